SELECT row_number() OVER (ORDER BY shop_id, item_id)::INT AS row_no, *
FROM (${training_panel})
WHERE date_block_num = 1
QUALIFY row_no <= 30
