SELECT split_name, feature_name, avg(value) AS mean_value, avg((value = 0)::INT) AS zero_share,
       CASE WHEN min(value) < max(value) AND min(item_cnt_month) < max(item_cnt_month)
            THEN corr(value, item_cnt_month) END AS correlation
FROM (
    UNPIVOT (SELECT split_name, item_cnt_month, COLUMNS('lagged') FROM (${feature_matrix}))
    ON COLUMNS('lagged') INTO NAME feature_name VALUE value
)
WHERE split_name <> 'test'
GROUP BY ALL
