SELECT *, min(posted_at) OVER (PARTITION BY sale_id) AS first_posted_at
FROM sales_feed
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY posted_at DESC) = 1
