WITH sales AS (
    SELECT 'history' AS source_name, * FROM daily_sales
    UNION ALL BY NAME
    SELECT 'feed' AS source_name, sale_id AS source_id, * FROM (${current_sales})
    UNION ALL BY NAME
    SELECT 'upload' AS source_name, file_id AS source_id, * EXCLUDE (sale_date)
    FROM (${judged_upload_lines})
    WHERE status IN ('ok', 'bad_date')
      AND file_id IN (SELECT min(file_id) FROM sales_files GROUP BY file_name, csv_text)
)
SELECT source_name, source_id, line_no,
       CASE
           WHEN date_text LIKE '%0000%' THEN NULL
           WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d')
               THEN try_strptime(date_text, '%Y-%m-%d')
           WHEN regexp_full_match(date_text, '\d\d?(\.\d\d?\.|/\d\d?/|-\d\d?-)\d{4}')
               THEN try_strptime(translate(date_text, '/-', '..'), '%d.%m.%Y')
       END::DATE AS sale_date,
       date_block_num, shop_id, item_id, item_price, item_cnt_day
FROM sales
