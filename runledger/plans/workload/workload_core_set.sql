-- uses: recent_text_counts
SELECT cube_name, query_language, row_number() OVER busiest AS position, query_text, num_queries,
       sum(num_queries) OVER busiest / total AS covered_share
FROM recent_text_counts
WINDOW busiest AS (PARTITION BY cube_name, query_language ORDER BY num_queries DESC, query_text)
QUALIFY (sum(num_queries) OVER busiest - num_queries) * 100 < total * 80
