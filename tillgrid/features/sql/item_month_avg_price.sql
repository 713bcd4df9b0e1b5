WITH months AS (
    SELECT date_block_num, item_id, count(item_price) AS priced_rows, sum(item_price) AS total
    FROM daily_sales
    GROUP BY ALL
),
all_time AS (
    SELECT item_id, count(item_price) AS all_rows, sum(item_price) AS all_total
    FROM daily_sales
    GROUP BY ALL
)
SELECT date_block_num, item_id, priced_rows, total::DOUBLE / priced_rows AS date_item_avg_price,
       all_total::DOUBLE / all_rows AS item_avg_price,
       CASE WHEN all_total = 0 THEN NULL
            WHEN total * all_rows = all_total * priced_rows THEN 0
            ELSE (date_item_avg_price - item_avg_price) / item_avg_price
       END AS price_delta
FROM months JOIN all_time USING (item_id)
