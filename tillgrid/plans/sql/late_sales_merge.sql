WITH all_sales AS MATERIALIZED (
    SELECT * FROM daily_sales UNION ALL BY NAME SELECT * FROM (${current_sales})
),
merged AS (
    WITH daily_sales AS (SELECT * FROM all_sales) SELECT * FROM (${training_panel})
)
SELECT merged.*, previous.item_cnt_month AS previous_cnt,
       CASE WHEN previous_cnt IS NULL THEN 'inserted'
            WHEN previous_cnt <> merged.item_cnt_month THEN 'updated'
            ELSE 'unchanged'
       END AS change_kind
FROM merged LEFT JOIN (${training_panel}) previous USING (date_block_num, shop_id, item_id)
