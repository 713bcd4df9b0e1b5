WITH next_months AS (
    SELECT date_block_num + 1 AS date_block_num, item_id, avg(item_cnt_month) AS item_mean
    FROM (${training_panel})
    GROUP BY ALL
)
SELECT date_block_num, count(*) AS cell_count, sqrt(avg(item_cnt_month ** 2)) AS rmse_zero,
       sqrt(avg((item_cnt_month - coalesce(item_cnt_month_lagged_1, 0)) ** 2)) AS rmse_last_month,
       sqrt(avg((item_cnt_month - coalesce(item_cnt_month_lagged_12, 0)) ** 2)) AS rmse_last_year,
       sqrt(avg((item_cnt_month - coalesce(item_mean, 0)) ** 2)) AS rmse_item_mean
FROM (${calendar_lag}) LEFT JOIN next_months USING (date_block_num, item_id)
WHERE date_block_num BETWEEN 12 AND 33
GROUP BY date_block_num
