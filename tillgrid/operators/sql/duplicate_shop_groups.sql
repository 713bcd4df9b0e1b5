WITH RECURSIVE names AS (
    SELECT shop_id, regexp_replace(lower(shop_name), '[^\p{L}\p{Nd}]', '', 'g') AS text FROM shops
),
alike AS (
    SELECT DISTINCT a.shop_id AS shorter, b.shop_id AS longer
    FROM names a, names b, unnest(range(1, length(b.text) + 1)) AS places(i)
    WHERE a.text <> '' AND length(a.text) <= length(b.text)
      AND (starts_with(b.text, a.text) AND 3 * length(a.text) >= 2 * length(b.text)
           OR left(a.text, i - 1) = left(b.text, i - 1)
              AND substr(b.text, i + 1) IN (substr(a.text, i), substr(a.text, i + 1)))
),
links AS (SELECT shorter AS here, longer AS there FROM alike UNION SELECT longer, shorter FROM alike),
reached(shop_id, other) AS (
    SELECT shop_id, shop_id FROM shops
    UNION
    SELECT shop_id, there FROM reached JOIN links ON here = other
),
members AS (SELECT shop_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL),
shared AS (
    SELECT group_id, date_block_num
    FROM daily_sales JOIN members USING (shop_id)
    GROUP BY ALL
    HAVING count(DISTINCT shop_id) > 1
)
SELECT shop_id, group_id, group_size, count(date_block_num)::INT AS shared_blocks
FROM members LEFT JOIN shared USING (group_id)
GROUP BY ALL
