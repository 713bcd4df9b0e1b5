WITH cells AS (
    SELECT split_name, date_block_num, item_cnt_month,
           46 - list_count(list_value(*COLUMNS(* EXCLUDE (split_name)))) AS nulls
    FROM (${feature_matrix})
)
SELECT split_name, split_name || '_df_44_features_2024-11-01' AS table_name, 44 AS feature_count,
       count(date_block_num) AS row_count, min(date_block_num) AS first_block,
       max(date_block_num) AS last_block, sum(item_cnt_month) AS target_sum, 0::BIGINT AS lag_nulls,
       coalesce(sum(nulls), 0)::BIGINT AS other_nulls
FROM (VALUES ('train'), ('valid'), ('test')) AS splits(split_name)
LEFT JOIN cells USING (split_name)
GROUP BY split_name
