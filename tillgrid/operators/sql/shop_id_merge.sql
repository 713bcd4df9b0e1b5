WITH both_tables AS (
    SELECT 'daily_sales' AS table_name, date_block_num, shop_id, item_id,
           coalesce(item_cnt_day, 0) AS units
    FROM daily_sales
    UNION ALL
    SELECT 'test_pairs', 34, shop_id, item_id, NULL FROM test_pairs
)
SELECT table_name, date_block_num, merged AS shop_id, item_id, count(*) AS row_count,
       count(DISTINCT original)::INT AS source_shops, sum(units) AS net_units
FROM (SELECT * EXCLUDE (shop_id), shop_id AS original, ${merged_shop_id} AS merged FROM both_tables)
GROUP BY ALL
