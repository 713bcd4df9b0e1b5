WITH months AS (
    SELECT year, month, sum(total_units) AS total_units FROM (${daily_sales_trend}) GROUP BY ALL
)
SELECT now.*, past.total_units AS previous_year_units,
       (now.total_units - past.total_units) / nullif(past.total_units, 0) AS year_change
FROM months now LEFT JOIN months past ON past.year = now.year - 1 AND past.month = now.month
