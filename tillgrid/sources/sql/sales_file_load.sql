WITH upload_lines AS (${judged_upload_lines})
SELECT * EXCLUDE (date_text) FROM upload_lines WHERE status = 'ok'
UNION ALL BY NAME
SELECT file_id, line_no, status FROM upload_lines WHERE status <> 'ok'
