SELECT 'daily_sales' AS table_name, count(*) AS row_count, 6 AS column_count FROM daily_sales
UNION ALL SELECT 'item_catalog', count(*), 3 FROM item_catalog
UNION ALL SELECT 'item_categories', count(*), 2 FROM item_categories
UNION ALL SELECT 'shops', count(*), 2 FROM shops
UNION ALL SELECT 'test_pairs', count(*), 3 FROM test_pairs
