WITH months AS (
    SELECT block::INT AS block,
           count(DISTINCT item_id) FILTER (date_block_num = block) AS active_items,
           count(DISTINCT shop_id) FILTER (date_block_num = block) AS active_shops,
           count(DISTINCT item_id) AS items, count(DISTINCT shop_id) AS shops
    FROM range(34) AS blocks(block) LEFT JOIN daily_sales ON date_block_num BETWEEN 0 AND block
    GROUP BY ALL
)
SELECT block AS date_block_num, active_items, active_shops,
       items - lag(items, 1, 0) OVER (ORDER BY block) AS new_items,
       shops - lag(shops, 1, 0) OVER (ORDER BY block) AS new_shops,
       items AS cumulative_items, shops AS cumulative_shops
FROM months
