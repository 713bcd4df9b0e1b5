WITH ids AS (
    UNPIVOT (SELECT date_block_num::BIGINT AS date_block_num, shop_id, item_id FROM daily_sales)
    ON COLUMNS(*) INTO NAME column_name VALUE value
),
planned(column_name, planned_type, largest) AS (
    VALUES ('date_block_num', 'tinyint', 127), ('shop_id', 'tinyint', 127), ('item_id', 'smallint', 32767)
)
SELECT column_name, planned_type, min(value) AS min_value, max(value) AS max_value,
       count(*) FILTER (value NOT BETWEEN -largest - 1 AND largest) AS overflow_rows,
       CASE WHEN overflow_rows = 0 THEN planned_type
            WHEN count(TRY_CAST(value AS SMALLINT)) = count(value) THEN 'smallint'
            WHEN count(TRY_CAST(value AS INT)) = count(value) THEN 'int'
            ELSE 'bigint'
       END AS stored_type
FROM planned LEFT JOIN ids USING (column_name)
GROUP BY column_name, planned_type
