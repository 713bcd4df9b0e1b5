SELECT *, year(sale_date)::INT AS year, month(sale_date)::INT AS month, day(sale_date)::INT AS day,
       (year(sale_date) * 100 + month(sale_date))::INT AS year_month,
       year_month::VARCHAR AS month_label, sale_date::VARCHAR AS date_label
FROM (SELECT *, ${readable_date} AS sale_date FROM daily_sales)
