SELECT count(DISTINCT shop_id) AS shop_count, count(DISTINCT item_id) AS item_count,
       count(*) AS row_count, count(DISTINCT (shop_id, item_id)) AS pair_count,
       shop_count * item_count - pair_count AS missing_pairs,
       missing_pairs = 0 AND row_count = pair_count AS is_full_grid
FROM test_pairs
