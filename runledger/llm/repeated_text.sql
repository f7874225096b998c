WITH texts AS (
    SELECT doc_id, encode(coalesce(max(text), '')) AS bytes FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id
), places AS (
    SELECT doc_id, place, bytes[place:place + 49] AS ahead
    FROM (SELECT *, unnest(generate_series(1, octet_length(bytes))) AS place FROM texts)
), earliest AS (
    SELECT ahead, min(doc_id) AS first_id FROM places WHERE octet_length(ahead) = 50 GROUP BY ahead
), covered AS (
    SELECT doc_id, place, hex(ahead[1:1]) AS byte,
        bool_or(doc_id > first_id IS TRUE) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM places LEFT JOIN earliest USING (ahead)
), edges AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN edges USING (doc_id)
GROUP BY doc_id
