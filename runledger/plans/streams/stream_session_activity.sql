-- uses: executions
WITH gaps AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY protocol, run_id, session_id ORDER BY ts) AS gap_us
    FROM executions
    WHERE session_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap_us > 30000000)
                  OVER (PARTITION BY protocol, run_id, session_id ORDER BY ts) AS stretch
    FROM gaps
)
SELECT protocol, run_id, session_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS executions,
       count(*) FILTER (status = 'FAILED') AS failed, last(query_name ORDER BY ts, run_key) AS last_query
FROM numbered
GROUP BY protocol, run_id, session_id, stretch
