-- uses: user_queries
WITH counted AS (
    SELECT cube_name, query_language, sha256(query_text) AS query_hash,
           count(*) FILTER (planning_started <= TIMESTAMPTZ '2024-02-09 00:00:00+00') AS earlier_count,
           count(*) FILTER (planning_started > TIMESTAMPTZ '2024-02-09 00:00:00+00') AS recent_count
    FROM user_queries
    WHERE succeeded AND query_text IS NOT NULL
      AND planning_started > TIMESTAMPTZ '2024-01-10 00:00:00+00'
      AND planning_started <= TIMESTAMPTZ '2024-03-10 00:00:00+00'
    GROUP BY ALL
)
SELECT *,
       earlier_count / nullif(sum(earlier_count) OVER workload, 0) AS earlier_share,
       recent_count / nullif(sum(recent_count) OVER workload, 0) AS recent_share,
       CASE 0 WHEN earlier_count THEN 'new' WHEN recent_count THEN 'retired' ELSE 'continuing' END AS trend
FROM counted
WINDOW workload AS (PARTITION BY cube_name, query_language)
