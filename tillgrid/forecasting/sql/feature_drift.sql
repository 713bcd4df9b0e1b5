WITH cells AS (
    SELECT split_name,
           round(COLUMNS('avg_|lagged|last_sale|mnths_since')::DOUBLE, 6)
    FROM (${feature_matrix})
),
-- A row without a split keeps every feature's name when there are no cells.
long AS (
    FROM (FROM cells UNION ALL BY NAME SELECT NULL AS split_name)
    UNPIVOT INCLUDE NULLS (value FOR feature_name IN (COLUMNS(* EXCLUDE (split_name))))
),
counts AS (
    SELECT compared.split_name, feature_name, value,
           count(*) FILTER (long.split_name = 'train') AS train_rows,
           count(*) FILTER (long.split_name = compared.split_name) AS own_rows
    FROM long, (VALUES ('valid'), ('test')) AS compared (split_name)
    GROUP BY ALL
),
gaps AS (
    SELECT split_name, feature_name,
           abs(sum(train_rows) OVER so_far / nullif(sum(train_rows) OVER whole, 0)
               - sum(own_rows) OVER so_far / nullif(sum(own_rows) OVER whole, 0)) AS gap
    FROM counts
    WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY split_name, feature_name),
           so_far AS (PARTITION BY split_name, feature_name ORDER BY value)
)
SELECT split_name, feature_name,
       sum(if(value IS NULL, train_rows, 0)) / nullif(sum(train_rows), 0) AS train_null_share,
       sum(if(value IS NULL, own_rows, 0)) / nullif(sum(own_rows), 0) AS null_share,
       max(gap) AS distance
FROM (FROM counts UNION ALL BY NAME FROM gaps)
GROUP BY ALL
