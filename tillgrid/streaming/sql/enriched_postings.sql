SELECT postings.*, item_name, item_category_id, item_category_name, shop_name,
       item_price::DOUBLE * item_cnt_day AS revenue
FROM (SELECT DISTINCT * FROM sales_feed) postings
LEFT JOIN item_catalog USING (item_id)
LEFT JOIN item_categories USING (item_category_id)
LEFT JOIN shops USING (shop_id)
