WITH looking_ahead AS MATERIALIZED (${unfilled_features}),
prices AS (
    SELECT item_id, date_block_num AS past_block, sum(item_price) AS total, count(item_price) AS priced
    FROM daily_sales
    GROUP BY ALL
),
revenues AS (SELECT shop_id, date_block_num AS past_block, revenue FROM (${exact_shop_revenue})),
usual_prices AS (
    SELECT item_id, date_block_num, sum(total) AS usual_total, sum(priced)::BIGINT AS usual_priced
    FROM prices JOIN range(35) AS blocks(date_block_num) ON past_block < date_block_num
    GROUP BY ALL
),
usual_revenues AS (
    SELECT shop_id, date_block_num, avg(revenue) AS usual_revenue
    FROM revenues JOIN range(35) AS blocks(date_block_num) ON past_block < date_block_num
    GROUP BY ALL
),
lags AS (
    SELECT now.date_block_num, now.shop_id, now.item_id, k, past.date_block_num AS past_block
    FROM (SELECT *, unnest(range(1, 7)) AS k FROM looking_ahead) now
    LEFT JOIN looking_ahead past
        ON past.shop_id = now.shop_id AND past.item_id = now.item_id
        AND past.date_block_num = now.date_block_num - k
),
deltas AS (
    SELECT date_block_num, shop_id, item_id, k,
           CASE WHEN usual_total = 0 THEN NULL
                WHEN total * usual_priced = usual_total * priced THEN 0
                ELSE (total::DOUBLE / priced) / (usual_total::DOUBLE / usual_priced) - 1
           END AS delta,
           revenue / nullif(usual_revenue, 0) - 1 AS revenue_delta
    FROM lags
    LEFT JOIN prices USING (item_id, past_block)
    LEFT JOIN revenues USING (shop_id, past_block)
    LEFT JOIN usual_prices USING (item_id, date_block_num)
    LEFT JOIN usual_revenues USING (shop_id, date_block_num)
),
trends AS (
    SELECT date_block_num, shop_id, item_id, ${first_price_move} AS price_move,
           max(revenue_delta) FILTER (k = 1) AS revenue_move
    FROM deltas
    GROUP BY ALL
),
features AS (
    SELECT COLUMNS(lambda name: name NOT LIKE '%avg_item_cnt' AND name <> 'date_item_avg_price')
    FROM (
        SELECT looking_ahead.* REPLACE (
            price_move AS perc_detla_price_lagged, revenue_move AS delta_revenue_lagged_1
        )
        FROM looking_ahead JOIN trends USING (date_block_num, shop_id, item_id)
    )
)
${published_rows}
