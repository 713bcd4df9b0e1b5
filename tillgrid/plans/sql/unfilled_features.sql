-- The feature table after the five building steps: all blocks, and no null filled.
SELECT * EXCLUDE (pair_id), pair_id
FROM (${combined_panel})
JOIN (${mean_encoding_suite}) USING (date_block_num, shop_id, item_id)
JOIN (${price_trend}) USING (date_block_num, shop_id, item_id)
JOIN (${revenue_trend}) USING (date_block_num, shop_id, item_id)
JOIN (${recency_features}) USING (date_block_num, shop_id, item_id)
