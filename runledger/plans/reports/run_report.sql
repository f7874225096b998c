-- uses: executions, latency_stats
WITH totals AS (
    SELECT protocol, run_id,
           count(*) FILTER (status = 'SUCCEEDED') AS succeeded,
           count(DISTINCT session_id) AS sessions,
           max(end_ms) - min(start_ms) AS span_ms,
           count(*) FILTER (status = 'SUCCEEDED' AND duration_ms < 1000) AS fast,
           count(*) FILTER (status = 'SUCCEEDED' AND duration_ms BETWEEN 1000 AND 5999) AS medium,
           count(*) FILTER (status = 'SUCCEEDED' AND duration_ms >= 6000) AS slow
    FROM executions
    GROUP BY ALL
)
SELECT protocol, run_id, executions, succeeded, failed, sessions, span_ms,
       CASE WHEN span_ms > 0 THEN executions * 1000 / span_ms END AS per_second,
       mean_ms, p50_ms, p75_ms, p95_ms, p99_ms, fast, medium, slow
FROM totals JOIN latency_stats USING (protocol, run_id)
WHERE scope = 'run'
