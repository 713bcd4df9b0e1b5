SELECT item_id, test_rows, coalesce(sold, 0) AS sale_rows, sold IS NULL AS unseen,
       count(*) FILTER (sold IS NULL) OVER () AS unseen_total, count(*) OVER () AS test_total
FROM (SELECT item_id, count(*) AS test_rows FROM test_pairs GROUP BY ALL)
LEFT JOIN (SELECT item_id, count(*) AS sold FROM daily_sales GROUP BY ALL) USING (item_id)
