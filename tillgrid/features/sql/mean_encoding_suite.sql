WITH means AS MATERIALIZED (
    SELECT date_block_num, shop_id, item_id,
           avg(item_cnt_month) OVER (PARTITION BY date_block_num) AS by_month,
           avg(item_cnt_month) OVER (PARTITION BY date_block_num, item_id) AS by_item,
           avg(item_cnt_month) OVER (PARTITION BY date_block_num, shop_id) AS by_shop,
           avg(item_cnt_month) FILTER (item_category_id IS NOT NULL)
               OVER (PARTITION BY date_block_num, item_category_id) AS by_item_category,
           avg(item_cnt_month) FILTER (item_category_id IS NOT NULL)
               OVER (PARTITION BY date_block_num, shop_id, item_category_id) AS by_shop_item_category,
           avg(item_cnt_month) FILTER (item_type_id IS NOT NULL)
               OVER (PARTITION BY date_block_num, shop_id, item_type_id) AS by_shop_item_type,
           avg(item_cnt_month) FILTER (item_sub_type_id IS NOT NULL)
               OVER (PARTITION BY date_block_num, shop_id, item_sub_type_id) AS by_shop_item_sub_type,
           avg(item_cnt_month) FILTER (city_id IS NOT NULL)
               OVER (PARTITION BY date_block_num, city_id) AS by_city,
           avg(item_cnt_month) FILTER (city_id IS NOT NULL)
               OVER (PARTITION BY date_block_num, item_id, city_id) AS by_item_city,
           avg(item_cnt_month) FILTER (item_type_id IS NOT NULL)
               OVER (PARTITION BY date_block_num, item_type_id) AS by_item_type,
           avg(item_cnt_month) FILTER (item_sub_type_id IS NOT NULL)
               OVER (PARTITION BY date_block_num, item_sub_type_id) AS by_item_sub_type
    FROM (${combined_panel})
)
SELECT date_block_num, shop_id, item_id,
       now.by_month AS date_avg_item_cnt,
       lag1.by_month AS date_avg_item_cnt_lagged_1,
       now.by_item AS date_item_avg_item_cnt,
       lag1.by_item AS date_item_avg_item_cnt_lagged_1,
       lag2.by_item AS date_item_avg_item_cnt_lagged_2,
       lag3.by_item AS date_item_avg_item_cnt_lagged_3,
       lag6.by_item AS date_item_avg_item_cnt_lagged_6,
       lag12.by_item AS date_item_avg_item_cnt_lagged_12,
       now.by_shop AS date_shop_avg_item_cnt,
       lag1.by_shop AS date_shop_avg_item_cnt_lagged_1,
       lag2.by_shop AS date_shop_avg_item_cnt_lagged_2,
       lag3.by_shop AS date_shop_avg_item_cnt_lagged_3,
       lag6.by_shop AS date_shop_avg_item_cnt_lagged_6,
       lag12.by_shop AS date_shop_avg_item_cnt_lagged_12,
       now.by_item_category AS date_item_category_avg_item_cnt,
       lag1.by_item_category AS date_item_category_avg_item_cnt_lagged_1,
       now.by_shop_item_category AS date_shop_item_category_avg_item_cnt,
       lag1.by_shop_item_category AS date_shop_item_category_avg_item_cnt_lagged_1,
       now.by_shop_item_type AS date_shop_item_type_avg_item_cnt,
       lag1.by_shop_item_type AS date_shop_item_type_avg_item_cnt_lagged_1,
       now.by_shop_item_sub_type AS date_shop_item_sub_type_avg_item_cnt,
       lag1.by_shop_item_sub_type AS date_shop_item_sub_type_avg_item_cnt_lagged_1,
       now.by_city AS date_city_avg_item_cnt,
       lag1.by_city AS date_city_avg_item_cnt_lagged_1,
       now.by_item_city AS date_item_city_avg_item_cnt,
       lag1.by_item_city AS date_item_city_avg_item_cnt_lagged_1,
       now.by_item_type AS date_item_type_avg_item_cnt,
       lag1.by_item_type AS date_item_type_avg_item_cnt_lagged_1,
       now.by_item_sub_type AS date_item_sub_type_avg_item_cnt,
       lag1.by_item_sub_type AS date_item_sub_type_avg_item_cnt_lagged_1
FROM means now
LEFT JOIN (SELECT * REPLACE (date_block_num + 1 AS date_block_num) FROM means) lag1
    USING (date_block_num, shop_id, item_id)
LEFT JOIN (SELECT * REPLACE (date_block_num + 2 AS date_block_num) FROM means) lag2
    USING (date_block_num, shop_id, item_id)
LEFT JOIN (SELECT * REPLACE (date_block_num + 3 AS date_block_num) FROM means) lag3
    USING (date_block_num, shop_id, item_id)
LEFT JOIN (SELECT * REPLACE (date_block_num + 6 AS date_block_num) FROM means) lag6
    USING (date_block_num, shop_id, item_id)
LEFT JOIN (SELECT * REPLACE (date_block_num + 12 AS date_block_num) FROM means) lag12
    USING (date_block_num, shop_id, item_id)
