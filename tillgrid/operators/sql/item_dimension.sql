SELECT item_id, item_category_id, item_type_id, item_sub_type_id
FROM item_catalog LEFT JOIN (${category_dimension}) USING (item_category_id)
