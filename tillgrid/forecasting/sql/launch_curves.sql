WITH months AS (
    SELECT item_id, min(date_block_num) OVER (PARTITION BY item_id) AS launch,
           date_block_num - launch AS age, greatest(coalesce(sum(item_cnt_day), 0), 0) AS units
    FROM daily_sales
    GROUP BY item_id, date_block_num
)
SELECT item_id,
       sum(units * (age = 0)::INT) / sum(units) AS share_0,
       sum(units * (age = 1)::INT) / sum(units) AS share_1,
       sum(units * (age = 2)::INT) / sum(units) AS share_2,
       sum(units * (age = 3)::INT) / sum(units) AS share_3,
       sum(units * (age = 4)::INT) / sum(units) AS share_4,
       sum(units * (age = 5)::INT) / sum(units) AS share_5
FROM months
WHERE launch BETWEEN 1 AND 28 AND age <= 5
GROUP BY item_id
HAVING sum(units) > 0
