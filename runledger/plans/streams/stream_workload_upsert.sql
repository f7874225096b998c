-- uses: user_queries
SELECT cube_name, query_language, sha256(query_text) AS query_hash, count(*) AS num_queries,
       min(planning_started) AS first_seen, max(planning_started) AS last_seen,
       max(query_id) AS source_query_id, avg(result_size) AS avg_result_size
FROM user_queries
WHERE succeeded AND cube_name IS NOT NULL AND query_language IS NOT NULL AND query_text IS NOT NULL
GROUP BY ALL
