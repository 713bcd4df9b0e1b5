WITH sales AS MATERIALIZED (${sale_date_parts})
SELECT 'bad_date' AS rule_name, count(*) AS checked_rows,
       count(*) FILTER (sale_date IS NULL) AS failed_rows
FROM sales
UNION ALL
SELECT 'block_mismatch', count(*), count(*) FILTER (date_block_num <> (year - 2022) * 12 + month - 1)
FROM sales
UNION ALL SELECT 'block_range', count(*), count(*) FILTER (date_block_num NOT BETWEEN 0 AND 33) FROM sales
UNION ALL SELECT 'null_price', count(*), count(*) FILTER (item_price IS NULL) FROM sales
UNION ALL SELECT 'non_positive_price', count(*), count(*) FILTER (item_price <= 0) FROM sales
UNION ALL SELECT 'null_count', count(*), count(*) FILTER (item_cnt_day IS NULL) FROM sales
UNION ALL SELECT 'non_positive_count', count(*), count(*) FILTER (item_cnt_day <= 0) FROM sales
UNION ALL
SELECT 'repeated_row', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM daily_sales))
FROM sales
UNION ALL
SELECT 'unknown_item', count(*), count(*) - count(listed.item_id)
FROM sales LEFT JOIN item_catalog listed USING (item_id)
UNION ALL
SELECT 'unknown_shop', count(*), count(*) - count(listed.shop_id)
FROM sales LEFT JOIN shops listed USING (shop_id)
UNION ALL
SELECT 'unknown_category', count(*), count(*) - count(listed.item_category_id)
FROM item_catalog LEFT JOIN item_categories listed USING (item_category_id)
UNION ALL
SELECT 'unknown_test_item', count(*), count(*) - count(listed.item_id)
FROM test_pairs LEFT JOIN item_catalog listed USING (item_id)
UNION ALL
SELECT 'unknown_test_shop', count(*), count(*) - count(listed.shop_id)
FROM test_pairs LEFT JOIN shops listed USING (shop_id)
