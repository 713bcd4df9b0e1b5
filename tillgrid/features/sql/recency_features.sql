SELECT date_block_num, shop_id, item_id,
       lag(date_block_num) OVER pair AS item_shop_last_sale_date,
       date_block_num - item_shop_last_sale_date AS mnths_since_last,
       date_block_num - min(date_block_num) OVER pair AS item_shop_mnths_since_first,
       date_block_num - min(date_block_num) OVER (PARTITION BY item_id) AS item_mnths_since_first
FROM (${panel_with_test_pairs})
WINDOW pair AS (PARTITION BY shop_id, item_id ORDER BY date_block_num)
