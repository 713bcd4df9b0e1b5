WITH pieces AS (
    SELECT item_category_id, nullif(item_category_name, '') AS name,
           [regexp_replace(piece, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
            FOR piece IN string_split(nullif(item_category_name, ''), '-')] AS stripped
    FROM item_categories
),
parts AS (
    SELECT item_category_id, stripped[1] AS item_type, coalesce(stripped[2], name) AS item_sub_type
    FROM pieces
)
SELECT *,
       CASE WHEN item_type IS NOT NULL
            THEN dense_rank() OVER (ORDER BY item_type NULLS LAST) - 1 END::INT AS item_type_id,
       CASE WHEN item_sub_type IS NOT NULL
            THEN dense_rank() OVER (ORDER BY item_sub_type NULLS LAST) - 1 END::INT AS item_sub_type_id
FROM parts
