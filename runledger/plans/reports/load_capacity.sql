WITH steps AS (
    SELECT run_id, test_name, model, concurrent_users, count(*) AS executions,
           count(*) FILTER (status = 'FAILED') / count(*) AS failure_share,
           list(duration_ms ORDER BY duration_ms NULLS LAST)[(95 * count(duration_ms) + 99) // 100] AS p95_ms
    FROM (SELECT DISTINCT * FROM sql_headers)
    WHERE concurrent_users IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT *, coalesce(p95_ms < 6000 AND failure_share <= 0.05, false) AS within_budget FROM steps
), limited AS (
    SELECT *, min(concurrent_users) FILTER (NOT within_budget) OVER (PARTITION BY run_id, test_name, model) AS broke_at
    FROM judged
)
SELECT * EXCLUDE (broke_at),
       max(concurrent_users) FILTER (broke_at IS NULL OR concurrent_users < broke_at)
           OVER (PARTITION BY run_id, test_name, model) AS sustained_users
FROM limited
