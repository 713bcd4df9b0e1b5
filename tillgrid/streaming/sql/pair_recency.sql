SELECT shop_id, item_id, len(blocks)::INT AS selling_blocks, blocks[-1] AS first_block,
       blocks[2] AS previous_block, blocks[1] AS last_block, 34 - blocks[1] AS mnths_since_last
FROM (
    SELECT shop_id, item_id, list(DISTINCT date_block_num ORDER BY date_block_num DESC) AS blocks
    FROM daily_sales
    WHERE date_block_num BETWEEN 0 AND 33 AND item_cnt_day > 0
    GROUP BY ALL
)
