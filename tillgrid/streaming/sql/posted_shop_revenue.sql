WITH daily_sales AS (${current_sales})
SELECT date_block_num, shop_id, sale_count, date_shop_total_revenue, delta_revenue
FROM (${shop_month_revenue}) JOIN (${exact_shop_revenue}) USING (date_block_num, shop_id)
