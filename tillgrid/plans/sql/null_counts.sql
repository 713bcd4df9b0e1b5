WITH counts AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (pair_id))) AS "\0"
    FROM (
        SELECT * REPLACE (0 AS perc_detla_price_lagged), 0 AS month
        FROM (${unfilled_features})
        WHERE date_block_num BETWEEN 12 AND 33
    )
)
SELECT column_name, nulls_before,
       CASE WHEN contains(column_name, 'item_cnt') THEN 0 ELSE nulls_before END AS nulls_after
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE nulls_before)
