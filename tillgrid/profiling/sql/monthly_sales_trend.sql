SELECT year_month, month_label, coalesce(sum(item_cnt_day), 0) AS total_units
FROM (${sale_date_parts})
WHERE sale_date IS NOT NULL
GROUP BY ALL
