-- uses: executions
WITH grouped AS (
    SELECT protocol, run_id, CASE grouping(query_name) WHEN 0 THEN 'query' ELSE 'run' END AS scope, query_name,
           count(*) AS executions, count(*) FILTER (status = 'FAILED') AS failed,
           min(duration_ms) AS min_ms, max(duration_ms) AS max_ms, avg(duration_ms) AS mean_ms,
           count(duration_ms) AS n, list(duration_ms ORDER BY duration_ms NULLS LAST) AS sorted
    FROM executions
    GROUP BY protocol, run_id, ROLLUP (query_name)
)
SELECT * EXCLUDE (n, sorted),
       sorted[(50 * n + 99) // 100] AS p50_ms, sorted[(75 * n + 99) // 100] AS p75_ms,
       sorted[(95 * n + 99) // 100] AS p95_ms, sorted[(99 * n + 99) // 100] AS p99_ms
FROM grouped
