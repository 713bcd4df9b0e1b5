SELECT * FROM (${training_panel})
UNION ALL BY NAME
SELECT 34 AS date_block_num, * FROM test_pairs
