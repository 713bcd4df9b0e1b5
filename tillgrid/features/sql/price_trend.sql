SELECT date_block_num, shop_id, item_id, date_item_avg_price,
       ${first_price_move} AS perc_detla_price_lagged
FROM (${price_deltas})
GROUP BY ALL
