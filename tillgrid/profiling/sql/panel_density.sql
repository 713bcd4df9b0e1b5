SELECT date_block_num, count(DISTINCT shop_id) AS shop_count, count(DISTINCT item_id) AS item_count,
       count(*) AS cell_count, count(*) FILTER (sale_rows IS NULL) AS filled_cells,
       count(*) FILTER (item_cnt_month = 0) AS zero_cells, count(*) FILTER (net_units < 0) AS clipped_low,
       count(*) FILTER (net_units > 20) AS clipped_high, sum(net_units) AS net_units,
       avg(item_cnt_month) AS mean_target
FROM (${panel_units})
GROUP BY date_block_num
