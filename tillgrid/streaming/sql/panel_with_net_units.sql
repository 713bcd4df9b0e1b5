SELECT date_block_num, shop_id, item_id, net_units, item_cnt_month FROM (${panel_units})
