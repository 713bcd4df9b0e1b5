WITH docs AS (
    SELECT doc_id, regexp_extract_all(${ascii_lower_text}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
items AS (
    SELECT item_id::VARCHAR AS item_id,
           regexp_extract_all(${ascii_lower_text}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 13) AS width
    FROM benchmark
),
windows AS (
    SELECT item_id, width,
           unnest([array_to_string(words[i + 1 : i + width], ' ')
                   FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM items
    WHERE width > 0
),
doc_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs
),
phrases AS (
    SELECT doc_id, start, width, array_to_string(ahead[1 : width], ' ') AS phrase
    FROM (
        SELECT doc_id, start, list(word) OVER (
            PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
        ) AS ahead
        FROM doc_words
    ), (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS found
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
        FROM phrases JOIN windows USING (width, phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(list_count(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
