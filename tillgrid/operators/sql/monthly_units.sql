SELECT date_block_num, shop_id, item_id, coalesce(sum(item_cnt_day), 0) AS item_cnt_month,
       count(*) AS sale_rows
FROM daily_sales
GROUP BY ALL
