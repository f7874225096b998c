-- uses: executions
SELECT protocol, run_id, to_timestamp(epoch_us(ts) // 5000000 * 5) AS window_start, count(*) AS executions,
       count(*) FILTER (status = 'SUCCEEDED') AS succeeded, count(*) FILTER (status = 'FAILED') AS failed,
       sum(duration_ms)::BIGINT AS total_ms, max(duration_ms) AS max_ms
FROM executions
GROUP BY ALL
