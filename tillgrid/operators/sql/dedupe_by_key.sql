SELECT item_id, date_block_num, sale_date, shop_id, item_price, item_cnt_day
FROM (${sale_date_parts})
QUALIFY 1 = row_number() OVER (
    PARTITION BY item_id
    ORDER BY date_block_num, sale_date NULLS LAST, shop_id, item_price NULLS LAST,
             item_cnt_day NULLS LAST
)
