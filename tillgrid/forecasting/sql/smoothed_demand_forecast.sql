WITH histories AS (
    SELECT shop_id, item_id, list(item_cnt_month ORDER BY date_block_num) AS units
    FROM (${training_panel})
    GROUP BY ALL
)
SELECT pair_id, shop_id, item_id, coalesce(len(units), 0)::INT AS history_cells,
       coalesce(list_reduce(units, lambda level, sold: 0.3 * sold + 0.7 * level), 0) AS forecast
FROM test_pairs LEFT JOIN histories USING (shop_id, item_id)
