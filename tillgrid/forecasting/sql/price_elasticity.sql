WITH months AS (
    SELECT item_id, date_block_num, avg(item_price) AS price, sum(item_cnt_day) AS units
    FROM daily_sales
    WHERE date_block_num BETWEEN 0 AND 33
    GROUP BY ALL
    HAVING price > 0 AND units > 0
),
points AS (
    SELECT item_id, ln(price) - avg(ln(price)) OVER item AS x, ln(units) - avg(ln(units)) OVER item AS y
    FROM months
    WINDOW item AS (PARTITION BY item_id)
)
SELECT item_category_id, count(DISTINCT item_id) AS item_count, count(*) AS point_count,
       CASE WHEN sum(x * x) >= 0.000001 THEN sum(x * y) / sum(x * x) END AS elasticity
FROM points JOIN item_catalog USING (item_id)
WHERE item_category_id IS NOT NULL
GROUP BY ALL
