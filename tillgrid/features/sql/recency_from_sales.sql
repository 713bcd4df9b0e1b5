WITH first_sales AS (
    SELECT item_id, min(date_block_num) AS first_sold
    FROM (${training_panel})
    WHERE item_cnt_month > 0
    GROUP BY ALL
)
SELECT date_block_num, shop_id, item_id,
       max(past_block) FILTER (past_units > 0) AS item_shop_last_sale_date,
       min(k) FILTER (past_units > 0) AS mnths_since_last,
       max(k) FILTER (past_units > 0) AS item_shop_mnths_since_first,
       max(date_block_num - first_sold) FILTER (first_sold < date_block_num) AS item_mnths_since_first
FROM (${earlier_cells}) LEFT JOIN first_sales USING (item_id)
GROUP BY ALL
