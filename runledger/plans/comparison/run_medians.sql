-- uses: executions
SELECT protocol, model, query_hash, run_id, count(*) AS executions,
       list(duration_ms ORDER BY duration_ms)[(count(*) + 1) // 2] AS median_ms
FROM executions
WHERE status = 'SUCCEEDED' AND duration_ms > 0 AND model IS NOT NULL AND query_hash IS NOT NULL
GROUP BY ALL
