-- uses: executions
WITH steps AS (
    SELECT *, row_number() OVER journey AS step, start_ms - lag(end_ms) OVER journey AS gap_ms
    FROM executions
    WHERE session_id IS NOT NULL
    WINDOW journey AS (PARTITION BY protocol, run_id, session_id ORDER BY start_ms NULLS LAST, run_key)
)
SELECT protocol, run_id, session_id, count(*) AS num_steps,
       string_agg(coalesce(query_name, '?'), ' > ' ORDER BY step) AS journey,
       sum(duration_ms)::BIGINT AS busy_ms,
       coalesce(sum(gap_ms) FILTER (gap_ms > 0), 0)::BIGINT AS pause_ms,
       count(*) FILTER (status = 'FAILED') AS failures,
       min(step) FILTER (status = 'FAILED') AS first_failed_step,
       first(query_name ORDER BY step) FILTER (status = 'FAILED') AS first_failed_query
FROM steps
GROUP BY ALL
