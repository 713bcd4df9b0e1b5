SELECT date_block_num, shop_id, item_id, item_cnt_month, city_id, item_category_id, item_type_id,
       item_sub_type_id, pair_id
FROM (${panel_with_test_pairs})
LEFT JOIN (${shop_dimension}) USING (shop_id)
LEFT JOIN (${item_dimension}) USING (item_id)
