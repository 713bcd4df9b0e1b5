SELECT date_block_num, shop_id, item_id,
       coalesce(perc_detla_price_lagged, 0) AS perc_detla_price_lagged, item_shop_last_sale_date,
       coalesce(mnths_since_last, -1) AS mnths_since_last
FROM (${price_trend}) JOIN (${recency_features}) USING (date_block_num, shop_id, item_id)
