WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           string_split(body, chr(10)) AS lines,
           [line FOR line IN lines IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS worded_lines
    FROM documents
),
windows AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (
        SELECT doc_id, unnest(range(start, start + 8)) AS place
        FROM (FROM windows WHERE len(phrase) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(worded_lines) - len(list_distinct(worded_lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed
           AND 10 * n_symbols <= n_words
           AND 2 * n_dup_lines <= len(lines)
           AND 2 * len(regexp_extract_all(body, '\p{Lu}')) <= word_chars
           AND 2 * len(regexp_extract_all(body, '[\p{L}\p{M}]')) >= word_chars
           AND word_chars BETWEEN 2 * n_words AND 20 * n_words AS kept
FROM docs LEFT JOIN repeats USING (doc_id)
