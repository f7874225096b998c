-- uses: archived_rows
WITH counts AS (
    SELECT pair_id, run_a, run_b, table_name, run_id, model, count(query_name) AS num_queries
    FROM run_pairs
    JOIN (SELECT * FROM archived_rows
          UNION ALL
          SELECT * REPLACE ('sql_logs' AS table_name) FROM archived_rows WHERE protocol = 'sql') USING (protocol)
    WHERE run_id IN (run_a, run_b)
    GROUP BY ALL
)
SELECT pair_id, table_name, run_id, model, num_queries,
       count(*) OVER whole = 2 AND count(DISTINCT num_queries) OVER whole = 1 AS passed,
       coalesce(sum(num_queries) FILTER (run_id = run_a) OVER one_model, 0)
           = coalesce(sum(num_queries) FILTER (run_id = run_b) OVER one_model, 0) AS model_matches
FROM counts
WINDOW whole AS (PARTITION BY pair_id, table_name), one_model AS (PARTITION BY pair_id, table_name, model)
