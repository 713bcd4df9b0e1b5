SELECT date_block_num, shop_id, item_id, min(k) FILTER (delta IS NOT NULL) AS lag_used,
       arg_min(delta, k) FILTER (delta IS NOT NULL) AS latest_price_delta
FROM (${price_deltas})
GROUP BY ALL
