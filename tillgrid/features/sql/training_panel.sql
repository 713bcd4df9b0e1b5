SELECT date_block_num, shop_id, item_id, item_cnt_month FROM (${panel_units})
