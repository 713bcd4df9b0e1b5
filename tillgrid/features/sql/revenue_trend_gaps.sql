SELECT date_block_num, count(*) AS cell_count, count(*) FILTER (missing) AS missing_cells,
       count(*) FILTER (missing AND mnths_since_last IS NULL) AS first_of_pair,
       count(*) FILTER (missing AND mnths_since_last > 1) AS after_gap,
       count(*) FILTER (missing AND mnths_since_last = 1) AS zero_baseline
FROM (SELECT *, delta_revenue_lagged_1 IS NULL AS missing FROM (${revenue_trend}))
JOIN (${recency_features}) USING (date_block_num, shop_id, item_id)
GROUP BY date_block_num
