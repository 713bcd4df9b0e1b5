SELECT item_id,
       CASE WHEN item_name IS NOT NULL THEN dense_rank() OVER (ORDER BY item_name NULLS LAST) - 1 END
           AS item_name_id
FROM item_catalog
