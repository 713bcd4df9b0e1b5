SELECT date_block_num, shop_id, item_id, item_cnt_month,
       max(past_units) FILTER (k = 1) AS item_cnt_month_lagged_1,
       max(past_units) FILTER (k = 2) AS item_cnt_month_lagged_2,
       max(past_units) FILTER (k = 3) AS item_cnt_month_lagged_3,
       max(past_units) FILTER (k = 6) AS item_cnt_month_lagged_6,
       max(past_units) FILTER (k = 12) AS item_cnt_month_lagged_12
FROM (${earlier_cells})
GROUP BY ALL
