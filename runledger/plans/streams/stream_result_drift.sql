WITH hashed AS (
    SELECT DISTINCT * FROM sql_details WHERE query_hash IS NOT NULL AND row_hash IS NOT NULL
), judged AS (
    SELECT pair_id, query_hash, run_key,
           EXISTS (SELECT 1 FROM hashed a WHERE a.run_id = run_a AND a.query_hash = b.query_hash) AS in_baseline,
           EXISTS (SELECT 1 FROM hashed a
                   WHERE a.run_id = run_a AND a.query_hash = b.query_hash AND a.row_hash = b.row_hash) AS seen
    FROM run_pairs JOIN hashed b ON protocol = 'sql' AND b.run_id = run_b
)
SELECT pair_id, query_hash, count(*) AS rows_seen, count(*) FILTER (NOT seen) AS unseen_rows,
       count(DISTINCT run_key) FILTER (NOT seen) AS executions_hit, in_baseline
FROM judged
GROUP BY ALL
