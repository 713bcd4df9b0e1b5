-- The dense panel with each cell's units before and after clipping; sale_rows is null if it has none.
SELECT date_block_num, shop_id, item_id, coalesce(sold.item_cnt_month, 0) AS net_units,
       least(greatest(net_units, 0), 20) AS item_cnt_month, sale_rows
FROM (SELECT DISTINCT date_block_num, shop_id FROM daily_sales)
JOIN (SELECT DISTINCT date_block_num, item_id FROM daily_sales) USING (date_block_num)
LEFT JOIN (${monthly_units}) sold USING (date_block_num, shop_id, item_id)
WHERE date_block_num BETWEEN 0 AND 33
