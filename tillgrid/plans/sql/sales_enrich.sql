SELECT nullif(date_text, '') AS date_text, date_block_num, shop_id, item_id, item_price, item_cnt_day,
       nullif(item_name, '') AS item_name, item_category_id,
       nullif(item_category_name, '') AS item_category_name, nullif(shop_name, '') AS shop_name
FROM daily_sales
LEFT JOIN item_catalog USING (item_id)
LEFT JOIN item_categories USING (item_category_id)
LEFT JOIN shops USING (shop_id)
