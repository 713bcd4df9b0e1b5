WITH sold AS (
    SELECT shop_id, item_id, date_block_num, sum(item_cnt_day) AS units
    FROM daily_sales
    WHERE date_block_num BETWEEN 0 AND 33
    GROUP BY ALL
    HAVING units > 0
),
trading AS (SELECT DISTINCT shop_id, date_block_num FROM daily_sales)
SELECT earlier.shop_id, earlier.item_id, earlier.date_block_num AS last_sold_block,
       later.date_block_num AS next_sold_block, count(*)::INT AS open_months,
       sum(least(earlier.units, later.units)) AS missed_units
FROM sold AS earlier
ASOF JOIN sold AS later
    ON later.shop_id = earlier.shop_id AND later.item_id = earlier.item_id
    AND earlier.date_block_num < later.date_block_num
JOIN trading
    ON trading.shop_id = earlier.shop_id
    AND trading.date_block_num > earlier.date_block_num AND trading.date_block_num < later.date_block_num
GROUP BY ALL
HAVING exp(-missed_units) < 0.001
