SELECT shop_id, city,
       CASE WHEN city IS NOT NULL THEN dense_rank() OVER (ORDER BY city NULLS LAST) - 1 END::INT
           AS city_id
FROM (
    SELECT shop_id,
           nullif(regexp_replace(regexp_extract(shop_name, '[^\s\v\x{85}\p{Z}]+'), '^!', ''), '')
               AS city
    FROM shops
)
