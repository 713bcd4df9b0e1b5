WITH means AS (
    SELECT date_block_num, shop_id, item_id,
           CASE WHEN item_category_id IS NOT NULL
                THEN avg(item_cnt_month) OVER (PARTITION BY date_block_num, item_category_id)
           END AS mean
    FROM (${training_panel}) LEFT JOIN item_catalog USING (item_id)
)
SELECT now.date_block_num, shop_id, item_id, now.mean AS mean_item_cnt_month,
       max(past.mean) FILTER (past.date_block_num = now.date_block_num - 1) AS mean_item_cnt_month_lagged_1,
       max(past.mean) FILTER (past.date_block_num = now.date_block_num - 2) AS mean_item_cnt_month_lagged_2,
       max(past.mean) FILTER (past.date_block_num = now.date_block_num - 3) AS mean_item_cnt_month_lagged_3,
       max(past.mean) FILTER (past.date_block_num = now.date_block_num - 6) AS mean_item_cnt_month_lagged_6,
       max(past.mean) FILTER (past.date_block_num = now.date_block_num - 12) AS mean_item_cnt_month_lagged_12
FROM means now JOIN means past USING (shop_id, item_id)
GROUP BY ALL
