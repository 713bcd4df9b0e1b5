SELECT date_block_num, shop_id, revenue::DOUBLE AS date_shop_total_revenue,
       avg(revenue) OVER (PARTITION BY shop_id) AS shop_avg_revenue,
       (date_shop_total_revenue - shop_avg_revenue) / nullif(shop_avg_revenue, 0) AS delta_revenue
FROM (${exact_shop_revenue})
