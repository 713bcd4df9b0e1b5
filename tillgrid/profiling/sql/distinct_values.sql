SELECT attribute, value_text, count(*) AS row_count
FROM (
    SELECT 'shop_name' AS attribute, shop_name AS value_text FROM shops
    UNION ALL SELECT 'city', city FROM (${shop_dimension})
    UNION ALL SELECT 'item_category_name', item_category_name FROM item_categories
    UNION ALL SELECT 'item_type', item_type FROM (${category_dimension})
    UNION ALL SELECT 'item_sub_type', item_sub_type FROM (${category_dimension})
)
GROUP BY ALL
