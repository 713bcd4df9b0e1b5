SELECT *, row_number() OVER (ORDER BY date_block_num, shop_id, item_id) AS month_position,
       row_number() OVER (ORDER BY shop_id, item_id, date_block_num) AS pair_position
FROM (${training_panel})
