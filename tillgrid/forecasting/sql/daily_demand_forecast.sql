WITH weeks AS (
    SELECT shop_id, dayofweek(sale_date) AS weekday, sum(item_cnt_day) AS units
    FROM (${sale_date_parts})
    WHERE date_block_num BETWEEN 0 AND 33 AND item_cnt_day > 0
    GROUP BY ALL
),
days AS (
    SELECT *, dayofweek(sale_date) AS weekday
    FROM (
        SELECT *, DATE '2024-11-01' + unnest(range(30))::INT AS sale_date
        FROM (${smoothed_demand_forecast})
    )
)
SELECT pair_id, shop_id, item_id, sale_date,
       forecast * coalesce(coalesce(units, 0) / sum(units) OVER (PARTITION BY pair_id), 1 / 30)
           AS forecast
FROM days LEFT JOIN weeks USING (shop_id, weekday)
