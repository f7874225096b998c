-- uses: user_queries, executions
WITH replayed AS (
    SELECT protocol, run_id, source_query_id, count(*) AS replays, avg(duration_ms) AS replay_ms
    FROM executions
    WHERE status = 'SUCCEEDED' AND duration_ms > 0 AND source_query_id IS NOT NULL
    GROUP BY ALL
), peers AS (
    SELECT query_text, count(*) AS n, avg(elapsed_us) / 1000 AS production_ms
    FROM user_queries
    WHERE succeeded AND elapsed_us > 0
    GROUP BY ALL
)
SELECT replayed.*, query_text IS NOT NULL AS traced, coalesce(n, 0) AS production_queries, production_ms,
       replay_ms / production_ms AS ratio
FROM replayed LEFT JOIN queries ON query_id = source_query_id LEFT JOIN peers USING (query_text)
