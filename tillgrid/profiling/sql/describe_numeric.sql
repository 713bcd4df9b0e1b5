SELECT column_name, count(value) AS value_count, avg(value) AS mean_value,
       stddev_samp(value) AS std_value, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM unnest(['date_block_num', 'shop_id', 'item_id', 'item_price', 'item_cnt_day']) AS names(column_name)
LEFT JOIN (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (date_text))::DOUBLE FROM daily_sales)
    ON COLUMNS(*) INTO NAME column_name VALUE value
) USING (column_name)
GROUP BY column_name
