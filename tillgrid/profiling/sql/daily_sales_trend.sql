SELECT sale_date, year, month, coalesce(sum(item_cnt_day), 0) AS total_units,
       CASE WHEN count(*) OVER seven = 7 THEN avg(total_units) OVER seven END AS smoothed_item_cnt_day
FROM (${sale_date_parts})
WHERE sale_date IS NOT NULL
GROUP BY sale_date, year, month
WINDOW seven AS (ORDER BY sale_date ROWS 6 PRECEDING)
