SELECT cells.date_block_num, cells.shop_id, item_id,
       max(delta_revenue) FILTER (k = 1) AS delta_revenue_lagged_1
FROM (${earlier_cells}) cells
LEFT JOIN (${shop_month_revenue}) revenue
    ON revenue.shop_id = cells.shop_id AND revenue.date_block_num = past_block
GROUP BY ALL
