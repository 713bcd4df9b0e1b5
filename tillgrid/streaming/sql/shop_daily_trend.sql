SELECT shop_id, sale_date, coalesce(sum(item_cnt_day), 0) AS total_units,
       CASE WHEN count(*) OVER seven = 7 THEN avg(total_units) OVER seven END AS smoothed_item_cnt_day
FROM (${sale_date_parts})
WHERE sale_date IS NOT NULL
GROUP BY shop_id, sale_date
WINDOW seven AS (PARTITION BY shop_id ORDER BY sale_date ROWS 6 PRECEDING)
