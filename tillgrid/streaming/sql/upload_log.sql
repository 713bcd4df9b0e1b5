SELECT file_id, file_name, count(*) FILTER (status = 'ok') AS ok_lines,
       count(*) FILTER (status <> 'ok') AS bad_lines, coalesce(sum(item_cnt_day), 0) AS net_units
FROM sales_files LEFT JOIN (${sales_file_load}) USING (file_id)
GROUP BY ALL
