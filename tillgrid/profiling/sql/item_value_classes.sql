WITH months AS (
    SELECT item_id, date_block_num, greatest(sum(item_cnt_day), 0) AS units,
           coalesce(sum(item_price::DECIMAL(38, 6) * item_cnt_day::BIGINT), 0) AS revenue
    FROM daily_sales
    WHERE date_block_num BETWEEN 0 AND 33
    GROUP BY ALL
),
lives AS (
    SELECT item_id, unnest(range(min(date_block_num), 34)) AS date_block_num FROM months GROUP BY item_id
),
items AS (
    SELECT item_id, sum(revenue) AS total, greatest(total, 0) AS earned,
           stddev_pop(coalesce(units, 0)) / nullif(avg(coalesce(units, 0)), 0) AS variation
    FROM lives LEFT JOIN months USING (item_id, date_block_num)
    GROUP BY item_id
),
ranked AS (
    SELECT *, sum(earned) OVER (ORDER BY earned DESC, item_id) - earned AS ahead,
           sum(earned) OVER () AS whole
    FROM items
)
SELECT item_id, total::DOUBLE AS revenue,
       CASE WHEN 100 * ahead < 80 * whole THEN 'A' WHEN 100 * ahead < 95 * whole THEN 'B' ELSE 'C' END
           AS value_class,
       variation,
       CASE WHEN round(variation, 12) <= 0.5 THEN 'X' WHEN round(variation, 12) <= 1 THEN 'Y' ELSE 'Z' END
           AS steadiness_class
FROM ranked
