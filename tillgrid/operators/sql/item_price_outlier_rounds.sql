-- q1 and q3 are four times the quartiles, which keeps the comparison exact.
WITH RECURSIVE passes(item_id, trimmed, prices) AS (
    SELECT item_id, 0, list(item_price::DECIMAL(28, 6) ORDER BY item_price)
    FROM daily_sales
    WHERE item_price > 0
    GROUP BY item_id
    UNION ALL
    SELECT item_id, trimmed + 1, kept
    FROM (
        SELECT *, [p FOR p IN prices IF 8 * p BETWEEN 5 * q1 - 3 * q3 AND 5 * q3 - 3 * q1] AS kept
        FROM (
            SELECT *,
                   prices[a // 4 + 1] * (4 - a % 4) + prices[(a + 3) // 4 + 1] * (a % 4) AS q1,
                   prices[b // 4 + 1] * (4 - b % 4) + prices[(b + 3) // 4 + 1] * (b % 4) AS q3
            FROM (SELECT *, len(prices) - 1 AS a, 3 * (len(prices) - 1) AS b FROM passes)
        )
    )
    WHERE len(kept) < len(prices)
)
SELECT item_id, max(len(prices)) AS priced_rows, min(len(prices)) AS kept_rows,
       max(trimmed) AS trim_rounds, max(prices[1])::DECIMAL(18, 6) AS min_price,
       min(prices[-1])::DECIMAL(18, 6) AS max_price, arg_max(list_avg(prices), trimmed) AS mean_price
FROM passes
GROUP BY item_id
