WITH files AS (
    SELECT file_id, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM sales_files
),
lines AS (
    SELECT file_id, string_split(lines[1], ',') AS header, unnest(lines) AS line,
           generate_subscripts(lines, 1)::INT AS line_no
    FROM files
),
texts AS (
    SELECT file_id, line_no, header, string_split(line, ',') AS fields,
           fields[list_position(header, 'date')] AS date_text,
           fields[list_position(header, 'date_block_num')] AS block,
           fields[list_position(header, 'shop_id')] AS shop,
           fields[list_position(header, 'item_id')] AS item,
           nullif(nullif(fields[list_position(header, 'item_price')], ''), 'NaN') AS price,
           nullif(nullif(fields[list_position(header, 'item_cnt_day')], ''), 'NaN') AS units
    FROM lines
    WHERE line_no > 1 AND line <> ''
),
judged AS (
    SELECT *, ${readable_date} AS day,
           CASE
               WHEN list_sort(header)
                    <> ['date', 'date_block_num', 'item_cnt_day', 'item_id', 'item_price', 'shop_id']
                   THEN 'bad_header'
               WHEN len(fields) <> 6 THEN 'bad_width'
               WHEN NOT regexp_full_match(block, '[0-9]{1,9}')
                   OR NOT regexp_full_match(shop, '[0-9]{1,18}')
                   OR NOT regexp_full_match(item, '[0-9]{1,18}')
                   OR NOT regexp_full_match(price, '-?[0-9]{1,12}(\.[0-9]{1,6})?')
                   OR NOT regexp_full_match(units, '-?[0-9]{1,12}(\.[0-9]{1,6})?')
                   THEN 'bad_number'
               WHEN day IS NULL THEN 'bad_date'
               ELSE 'ok'
           END AS status
    FROM texts
)
SELECT file_id, line_no, status, date_text, day AS sale_date,
       TRY_CAST(block AS INT) AS date_block_num,
       TRY_CAST(shop AS BIGINT) AS shop_id, TRY_CAST(item AS BIGINT) AS item_id,
       TRY_CAST(price AS DECIMAL(18, 6)) AS item_price, TRY_CAST(units AS DOUBLE) AS item_cnt_day
FROM judged
