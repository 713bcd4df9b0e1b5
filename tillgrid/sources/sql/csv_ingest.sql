SELECT table_name, nullif(date_text, '') AS date_text, date_block_num, shop_id, item_id, item_price,
       item_cnt_day, item_category_id, pair_id,
       nullif(coalesce(item_name, item_category_name, shop_name), '') AS name_text
FROM (
    SELECT 'daily_sales' AS table_name, * FROM daily_sales
    UNION ALL BY NAME SELECT 'item_catalog' AS table_name, * FROM item_catalog
    UNION ALL BY NAME SELECT 'item_categories' AS table_name, * FROM item_categories
    UNION ALL BY NAME SELECT 'shops' AS table_name, * FROM shops
    UNION ALL BY NAME SELECT 'test_pairs' AS table_name, * FROM test_pairs
)
