SELECT posted_day, count(*) AS postings, count(*) FILTER (sale_date IS NULL) AS undated,
       count(*) FILTER (sale_date < date_trunc('month', posted_day)) AS after_month_end,
       avg(posted_day - sale_date) AS mean_delay_days, max(posted_day - sale_date)::INT AS max_delay_days
FROM (
    SELECT posted_at::DATE AS posted_day, ${readable_date} AS sale_date
    FROM (SELECT DISTINCT * FROM sales_feed)
)
GROUP BY posted_day
