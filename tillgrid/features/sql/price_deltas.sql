-- Six rows per cell: the item's price delta k months back, null if the pair had no cell then.
WITH panel_cells AS MATERIALIZED (
    SELECT * FROM (${panel_with_test_pairs})
    LEFT JOIN (${item_month_avg_price}) USING (date_block_num, item_id)
)
SELECT now.date_block_num, now.shop_id, now.item_id, now.date_item_avg_price, k::INT AS k,
       past.price_delta AS delta
FROM (SELECT *, unnest(range(1, 7)) AS k FROM panel_cells) now
LEFT JOIN panel_cells past
    ON past.shop_id = now.shop_id AND past.item_id = now.item_id
    AND past.date_block_num = now.date_block_num - k
