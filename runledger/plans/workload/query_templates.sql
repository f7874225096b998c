WITH passes AS (
    SELECT *,
           CASE WHEN query_language = 'xmla' THEN regexp_replace(query_text, '&\[[^\]]*\]|"[^"]*"', '?', 'g')
                ELSE regexp_replace(query_text, '''[^'']*''', '?', 'g') END AS no_strings,
           regexp_replace(no_strings, '\b[0-9]+', '?', 'g') AS no_numbers,
           trim(regexp_replace(no_numbers, '[ \t\r\n]+', ' ', 'g'), ' ') AS one_line,
           regexp_replace(one_line, '\?([,. ]*\?)+', '?', 'g') AS no_lists
    FROM queries
    WHERE service = 'user-query' AND query_text IS NOT NULL
)
SELECT query_language,
       translate(no_lists, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS template,
       count(*) AS num_queries, count(DISTINCT query_text) AS distinct_texts, max(query_id) AS source_query_id
FROM passes
GROUP BY ALL
