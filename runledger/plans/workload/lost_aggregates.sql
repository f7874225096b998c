-- uses: warehouse_queries
WITH dated AS (
    SELECT *, planning_started > TIMESTAMPTZ '2024-02-09 00:00:00+00' AS recent
    FROM warehouse_queries
    WHERE query_text IS NOT NULL
      AND planning_started > TIMESTAMPTZ '2024-01-10 00:00:00+00'
      AND planning_started <= TIMESTAMPTZ '2024-03-10 00:00:00+00'
)
SELECT cube_name, sha256(query_text) AS query_hash,
       count(*) FILTER (NOT recent) AS earlier_queries,
       avg(hit::DOUBLE) FILTER (NOT recent) AS earlier_hit_rate,
       avg(elapsed_us) FILTER (NOT recent) / 1e6 AS earlier_seconds,
       count(*) FILTER (recent) AS recent_queries,
       avg(hit::DOUBLE) FILTER (recent) AS recent_hit_rate,
       avg(elapsed_us) FILTER (recent) / 1e6 AS recent_seconds,
       (recent_seconds - earlier_seconds) * recent_queries AS extra_seconds
FROM dated
GROUP BY cube_name, query_text
HAVING bool_or(recent) AND NOT bool_and(recent)
   AND 4 * (count(*) FILTER (hit AND NOT recent) * recent_queries - count(*) FILTER (hit AND recent) * earlier_queries)
       >= earlier_queries * recent_queries
