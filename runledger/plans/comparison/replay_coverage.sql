-- uses: user_queries, header_rows
WITH production AS (
    SELECT CASE query_language WHEN 'xmla' THEN 'xmla' ELSE 'sql' END AS protocol, cube_name AS model,
           sha256(query_text) AS query_hash
    FROM user_queries
    WHERE succeeded AND query_language IN ('sql', 'installer_sql', 'xmla')
      AND planning_started > TIMESTAMPTZ '2024-01-10 00:00:00+00'
)
SELECT protocol, run_id, model,
       count(DISTINCT query_hash) AS production_texts, count(query_hash) AS production_queries,
       count(DISTINCT query_hash) FILTER (replayed) AS covered_texts, count(replayed) AS covered_queries,
       covered_queries / nullif(production_queries, 0) AS traffic_share
FROM (SELECT DISTINCT protocol, run_id, model FROM header_rows WHERE model IS NOT NULL)
LEFT JOIN production USING (protocol, model)
LEFT JOIN (SELECT DISTINCT protocol, run_id, model, query_hash, true AS replayed FROM header_rows)
    USING (protocol, run_id, model, query_hash)
GROUP BY protocol, run_id, model
