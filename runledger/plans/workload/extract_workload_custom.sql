-- uses: extract_workload
SELECT cube_name AS model, query_language AS protocol,
       row_number() OVER (PARTITION BY cube_name, query_language ORDER BY inbound_text, source_query_id) AS position,
       'Q-' || left(sha256(concat_ws(':', sha256(inbound_text), project_id)), 20) AS query_name,
       source_query_id, inbound_text AS query_text
FROM extract_workload
WHERE query_language = 'sql' OR cube_name = 'retail_orders'
