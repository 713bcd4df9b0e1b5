WITH clean_sales AS MATERIALIZED (
    SELECT * REPLACE (${merged_shop_id} AS shop_id) FROM (${outlier_trim})
),
clean_pairs AS MATERIALIZED (
    SELECT * REPLACE (${merged_shop_id} AS shop_id), 34 AS date_block_num FROM test_pairs
),
distinct_cells AS (
    WITH daily_sales AS (SELECT * FROM clean_sales),
    test_pairs AS (SELECT DISTINCT 0::BIGINT AS pair_id, shop_id, item_id FROM clean_pairs)
    SELECT * FROM (${feature_matrix})
)
SELECT distinct_cells.* REPLACE (clean_pairs.pair_id AS pair_id)
FROM distinct_cells LEFT JOIN clean_pairs USING (date_block_num, shop_id, item_id)
