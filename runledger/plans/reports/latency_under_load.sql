-- uses: executions
WITH kept AS (
    SELECT * FROM executions WHERE start_ms < end_ms
), loaded AS (
    SELECT e.protocol, e.run_key, e.model, e.status, e.end_ms - e.start_ms AS elapsed_ms, count(*) AS in_flight
    FROM kept e JOIN kept other ON other.start_ms <= e.start_ms AND other.end_ms > e.start_ms
    GROUP BY ALL
)
SELECT protocol, model, (2 ** floor(log2(in_flight)))::BIGINT AS load_level,
       count(*) AS executions, count(*) FILTER (status = 'FAILED') AS failed, avg(elapsed_ms) AS mean_ms,
       list(elapsed_ms ORDER BY elapsed_ms)[(95 * count(*) + 99) // 100] AS p95_ms
FROM loaded
GROUP BY ALL
