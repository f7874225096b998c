-- The queries to retest, given the records of the query files as the table ingested_workload.
-- uses: run_differences, header_rows
WITH offences AS (
    SELECT pair_id, query_hash, string_agg(DISTINCT check_name, ',' ORDER BY check_name) AS checks,
           sum(violations)::BIGINT AS violations
    FROM run_differences
    GROUP BY ALL
), executed AS (
    SELECT pair_id, protocol, model, query_hash, max(query_name) AS query_name, max(source_query_id) AS source_query_id
    FROM run_pairs JOIN header_rows USING (protocol)
    WHERE run_id IN (run_a, run_b)
    GROUP BY ALL
), texts AS (
    SELECT query_text, unnest([sha256(query_text), md5(query_text)]) AS query_hash
    FROM (SELECT query_text FROM queries UNION SELECT query_text FROM ingested_workload)
    WHERE query_text <> ''
)
SELECT pair_id, protocol, model, query_hash,
       CASE WHEN query_text IS NOT NULL
            THEN count(query_text) OVER (PARTITION BY pair_id, model ORDER BY violations DESC, query_hash) END AS position,
       query_name, source_query_id, query_text, checks, violations
FROM executed JOIN offences USING (pair_id, query_hash) LEFT JOIN texts USING (query_hash)
