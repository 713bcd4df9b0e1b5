-- A value is below the quantile when the last of its copies stands before the quantile's position.
WITH priced AS (
    SELECT * FROM daily_sales
    WHERE item_price IS NOT NULL
    QUALIFY item_price > 0
        AND count(*) OVER (ORDER BY item_price) - 1 < 0.999 * (count(*) OVER () - 1)
)
SELECT * FROM priced
WHERE item_cnt_day IS NOT NULL
QUALIFY item_cnt_day > 0
    AND count(*) OVER (ORDER BY item_cnt_day) - 1 < 0.999 * (count(*) OVER () - 1)
