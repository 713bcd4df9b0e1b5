SELECT count(*) AS sale_rows, coalesce(sum(item_cnt_day), 0) AS net_units,
       count(DISTINCT sale_date) AS sale_days, count(DISTINCT item_id) AS items_sold,
       count(DISTINCT shop_id) AS shops_trading, count(*) FILTER (item_price < 0) AS negative_prices,
       count(*) FILTER (item_cnt_day < 0) AS negative_counts,
       quantile_cont(item_price::DOUBLE, 0.999) AS price_q999,
       quantile_cont(item_cnt_day, 0.999) AS count_q999,
       (SELECT count(*) FROM test_pairs) AS test_rows,
       (SELECT count(DISTINCT item_id) FROM test_pairs) AS test_items,
       (SELECT count(DISTINCT shop_id) FROM test_pairs) AS test_shops,
       (SELECT count(*) FROM (${unseen_items}) WHERE unseen) AS unseen_items,
       (SELECT count(*) FROM (${unseen_shops}) WHERE unseen) AS unseen_shops
FROM (${sale_date_parts})
