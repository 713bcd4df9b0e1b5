SELECT year_month, shop_id, item_id, item_category_id, avg(item_price) AS mean_item_price,
       coalesce(sum(item_cnt_day), 0) AS sum_item_cnt
FROM (${sale_date_parts}) JOIN item_catalog USING (item_id)
WHERE sale_date IS NOT NULL AND item_category_id IS NOT NULL
GROUP BY ALL
