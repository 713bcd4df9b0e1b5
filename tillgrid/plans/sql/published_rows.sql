-- What the export makes of a table named features.
SELECT * REPLACE (
    ${zero_filled_lags},
    coalesce(delta_revenue_lagged_1, 0) AS delta_revenue_lagged_1
), CASE date_block_num WHEN 34 THEN 'test' WHEN 33 THEN 'valid' ELSE 'train' END AS split_name
FROM features
WHERE date_block_num >= 12
