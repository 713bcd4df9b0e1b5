-- Replacements: the lagged means and the price trend with 0 in place of null.
coalesce(date_avg_item_cnt_lagged_1, 0) AS date_avg_item_cnt_lagged_1,
coalesce(date_item_avg_item_cnt_lagged_1, 0) AS date_item_avg_item_cnt_lagged_1,
coalesce(date_item_avg_item_cnt_lagged_2, 0) AS date_item_avg_item_cnt_lagged_2,
coalesce(date_item_avg_item_cnt_lagged_3, 0) AS date_item_avg_item_cnt_lagged_3,
coalesce(date_item_avg_item_cnt_lagged_6, 0) AS date_item_avg_item_cnt_lagged_6,
coalesce(date_item_avg_item_cnt_lagged_12, 0) AS date_item_avg_item_cnt_lagged_12,
coalesce(date_shop_avg_item_cnt_lagged_1, 0) AS date_shop_avg_item_cnt_lagged_1,
coalesce(date_shop_avg_item_cnt_lagged_2, 0) AS date_shop_avg_item_cnt_lagged_2,
coalesce(date_shop_avg_item_cnt_lagged_3, 0) AS date_shop_avg_item_cnt_lagged_3,
coalesce(date_shop_avg_item_cnt_lagged_6, 0) AS date_shop_avg_item_cnt_lagged_6,
coalesce(date_shop_avg_item_cnt_lagged_12, 0) AS date_shop_avg_item_cnt_lagged_12,
coalesce(date_item_category_avg_item_cnt_lagged_1, 0) AS date_item_category_avg_item_cnt_lagged_1,
coalesce(date_shop_item_category_avg_item_cnt_lagged_1, 0)
    AS date_shop_item_category_avg_item_cnt_lagged_1,
coalesce(date_shop_item_type_avg_item_cnt_lagged_1, 0) AS date_shop_item_type_avg_item_cnt_lagged_1,
coalesce(date_shop_item_sub_type_avg_item_cnt_lagged_1, 0)
    AS date_shop_item_sub_type_avg_item_cnt_lagged_1,
coalesce(date_city_avg_item_cnt_lagged_1, 0) AS date_city_avg_item_cnt_lagged_1,
coalesce(date_item_city_avg_item_cnt_lagged_1, 0) AS date_item_city_avg_item_cnt_lagged_1,
coalesce(date_item_type_avg_item_cnt_lagged_1, 0) AS date_item_type_avg_item_cnt_lagged_1,
coalesce(date_item_sub_type_avg_item_cnt_lagged_1, 0) AS date_item_sub_type_avg_item_cnt_lagged_1,
coalesce(perc_detla_price_lagged, 0) AS perc_detla_price_lagged
