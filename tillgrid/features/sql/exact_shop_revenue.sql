SELECT date_block_num, shop_id, count(*) AS sale_count,
       coalesce(sum(item_price::DECIMAL(38, 6) * item_cnt_day::BIGINT), 0) AS revenue
FROM daily_sales
GROUP BY ALL
