SELECT 'item_price' AS column_name, unnest([0.25, 0.5, 0.75, 0.999])::DECIMAL(4, 3) AS probability,
       unnest(quantile_cont(item_price::DOUBLE, [0.25, 0.5, 0.75, 0.999])) AS quantile_value
FROM daily_sales
UNION ALL
SELECT 'item_cnt_day', unnest([0.25, 0.5, 0.75, 0.999])::DECIMAL(4, 3),
       unnest(quantile_cont(item_cnt_day, [0.25, 0.5, 0.75, 0.999]))
FROM daily_sales
