SELECT item_id, item_category_id, item_units,
       CASE WHEN item_category_id IS NOT NULL
            THEN sum(item_units) OVER (PARTITION BY item_category_id) END AS category_units,
       CASE WHEN item_category_id IS NOT NULL
            THEN rank() OVER (PARTITION BY item_category_id ORDER BY item_units DESC) END AS category_rank
FROM (SELECT item_id, coalesce(sum(item_cnt_day), 0) AS item_units FROM daily_sales GROUP BY ALL)
LEFT JOIN item_catalog USING (item_id)
