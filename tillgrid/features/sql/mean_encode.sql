SELECT date_block_num, shop_id, item_id, item_category_id, item_cnt_month,
       CASE WHEN item_category_id IS NOT NULL
            THEN avg(item_cnt_month) OVER (PARTITION BY shop_id, item_category_id)
       END AS mean_item_cnt_month
FROM (${training_panel}) LEFT JOIN item_catalog USING (item_id)
