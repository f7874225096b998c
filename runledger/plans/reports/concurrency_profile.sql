-- uses: session_spans
WITH buckets AS (
    SELECT protocol, run_id, bucket_s, unnest(generate_series(first_ms, last_ms, bucket_s * 1000)) AS bucket_start_ms
    FROM (SELECT protocol, run_id, min(began) AS first_ms, max(ended) - 1 AS last_ms,
                 (last_ms - first_ms) // 1000000 + 1 AS bucket_s
          FROM session_spans WHERE began < ended GROUP BY protocol, run_id)
), instants AS (
    SELECT *, bucket_start_ms AS instant FROM buckets
    UNION
    SELECT buckets.*, began FROM buckets JOIN session_spans USING (protocol, run_id)
    WHERE began >= bucket_start_ms AND began < bucket_start_ms + bucket_s * 1000
)
SELECT protocol, run_id, bucket_start_ms, bucket_s,
       max((SELECT count(*) FROM session_spans s
            WHERE s.protocol = i.protocol AND s.run_id = i.run_id
              AND began <= instant AND instant < ended)) AS peak_sessions
FROM instants i
GROUP BY ALL
