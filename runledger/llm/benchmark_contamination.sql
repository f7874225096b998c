WITH texts AS (
    SELECT doc_id, NULL AS item_id, max(text) AS text FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id
    UNION ALL
    SELECT NULL, item_id, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, words[place:place + 9] AS phrase
    FROM worded, generate_series(1, greatest(len(words) - 9, 1)) AS starts(place)
    WHERE doc_id IS NULL AND len(words) > 0
), places AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS hit
    FROM places JOIN windows ON word = phrase[1] AND ahead[1:len(phrase)] = phrase
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
