WITH amounts AS (
    SELECT 'item_price' AS column_name, item_price::DECIMAL(30, 10) AS value FROM daily_sales
    UNION ALL SELECT 'item_cnt_day', item_cnt_day::BIGINT::DECIMAL(30, 10) FROM daily_sales
    UNION ALL SELECT unnest(['item_price', 'item_cnt_day']), NULL
),
boxes AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
           quantile_cont(value, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM amounts
    GROUP BY column_name
)
SELECT column_name, q1::DOUBLE AS q1, q2::DOUBLE AS median, q3::DOUBLE AS q3,
       min(value) FILTER (value >= low)::DOUBLE AS whisker_low,
       max(value) FILTER (value <= high)::DOUBLE AS whisker_high,
       count(*) FILTER (value < low) AS outliers_low, count(*) FILTER (value > high) AS outliers_high
FROM amounts JOIN boxes USING (column_name)
GROUP BY ALL
