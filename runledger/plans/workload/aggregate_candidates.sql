-- uses: warehouse_queries
SELECT cube_name,
       (row_number() OVER (PARTITION BY cube_name ORDER BY sum(elapsed_us) DESC, query_text))::INT AS position,
       query_text, max(query_id) AS source_query_id, count(*) AS num_queries, sum(elapsed_us) / 1e6 AS total_seconds
FROM warehouse_queries
WHERE cube_name IS NOT NULL AND query_text IS NOT NULL AND elapsed_us >= 0
GROUP BY cube_name, query_text
HAVING NOT bool_or(hit)
QUALIFY position <= 20
