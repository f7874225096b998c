-- uses: executions
WITH buckets AS (
    SELECT protocol, run_id, bucket_s, unnest(generate_series(first_ms, last_ms, bucket_s * 1000)) AS bucket_start_ms
    FROM (SELECT protocol, run_id, min(end_ms) AS first_ms, max(end_ms) AS last_ms,
                 (last_ms - first_ms) // 1000000 + 1 AS bucket_s
          FROM executions GROUP BY protocol, run_id)
)
SELECT b.protocol, b.run_id, bucket_start_ms, bucket_s, count(run_key) AS completions,
       count(*) FILTER (status = 'FAILED') AS failures, completions / bucket_s AS per_second,
       avg(duration_ms) AS mean_ms, max(duration_ms) AS max_ms
FROM buckets b
LEFT JOIN executions e ON e.protocol = b.protocol AND e.run_id = b.run_id
                      AND end_ms >= bucket_start_ms AND end_ms < bucket_start_ms + bucket_s * 1000
GROUP BY b.protocol, b.run_id, bucket_start_ms, bucket_s
