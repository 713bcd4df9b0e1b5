-- Every cell beside each earlier cell of its pair, k months back; k is null if there is none.
WITH panel_cells AS MATERIALIZED (${panel_with_test_pairs})
SELECT now.*, now.date_block_num - past.date_block_num AS k, past.date_block_num AS past_block,
       past.item_cnt_month AS past_units
FROM panel_cells now
LEFT JOIN panel_cells past
    ON past.shop_id = now.shop_id AND past.item_id = now.item_id
    AND past.date_block_num < now.date_block_num
