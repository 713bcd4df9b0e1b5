WITH found AS (
    SELECT 'shop_id' AS attribute, shop_id::VARCHAR AS value FROM daily_sales
    UNION SELECT 'item_id', item_id::VARCHAR FROM daily_sales
    UNION SELECT 'item_price', item_price::VARCHAR FROM daily_sales
    UNION SELECT 'item_category_id', item_category_id::VARCHAR
          FROM daily_sales LEFT JOIN item_catalog USING (item_id)
    UNION SELECT 'city', city FROM (${shop_dimension})
)
SELECT name AS attribute, count(found.attribute) AS distinct_count,
       count(found.attribute) > count(value) AS has_null
FROM unnest(['shop_id', 'item_id', 'item_price', 'item_category_id', 'city']) AS attributes(name)
LEFT JOIN found ON found.attribute = name
GROUP BY name
