-- uses: session_spans
WITH buckets AS (
    SELECT protocol, run_id, bucket_s, unnest(generate_series(first_ms, last_ms, bucket_s * 1000)) AS bucket_start_ms
    FROM (SELECT protocol, run_id, min(began) AS first_ms, max(began) AS last_ms,
                 (last_ms - first_ms) // 1000000 + 1 AS bucket_s
          FROM session_spans GROUP BY protocol, run_id)
)
SELECT protocol, run_id, bucket_start_ms, bucket_s,
       count(*) FILTER (began >= bucket_start_ms) AS arrivals, count(*) AS arrived_so_far
FROM buckets JOIN session_spans USING (protocol, run_id)
WHERE began < bucket_start_ms + bucket_s * 1000
GROUP BY ALL
