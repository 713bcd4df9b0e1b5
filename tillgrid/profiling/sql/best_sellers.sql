SELECT date_block_num, item_id,
       sum(count(*)) OVER (PARTITION BY date_block_num)::BIGINT AS block_rows, count(*) AS estimated_rows
FROM daily_sales
GROUP BY date_block_num, item_id
QUALIFY row_number() OVER (PARTITION BY date_block_num ORDER BY count(*) DESC, item_id) <= 10
