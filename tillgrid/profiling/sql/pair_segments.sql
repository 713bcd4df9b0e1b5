WITH history AS (SELECT * FROM daily_sales WHERE date_block_num BETWEEN 0 AND 33)
SELECT pair_id, shop_id, item_id,
       CASE WHEN pair_last_block IS NOT NULL THEN 'known_pair'
            WHEN shop_known AND item_last_block IS NOT NULL THEN 'new_pair'
            WHEN shop_known THEN 'new_item'
            WHEN item_last_block IS NOT NULL THEN 'new_shop'
            ELSE 'new_both'
       END AS segment,
       pair_last_block, item_last_block
FROM test_pairs
LEFT JOIN (SELECT shop_id, item_id, max(date_block_num) AS pair_last_block FROM history GROUP BY ALL)
    USING (shop_id, item_id)
LEFT JOIN (SELECT item_id, max(date_block_num) AS item_last_block FROM history GROUP BY ALL)
    USING (item_id)
LEFT JOIN (SELECT DISTINCT shop_id, true AS shop_known FROM history) USING (shop_id)
