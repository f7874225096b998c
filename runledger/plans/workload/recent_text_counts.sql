-- uses: user_queries
SELECT cube_name, query_language, query_text, count(*) AS num_queries,
       sum(count(*)) OVER (PARTITION BY cube_name, query_language) AS total
FROM user_queries
WHERE succeeded AND cube_name IS NOT NULL AND query_language IS NOT NULL AND query_text IS NOT NULL
  AND planning_started > TIMESTAMPTZ '2024-01-10 00:00:00+00'
GROUP BY cube_name, query_language, query_text
