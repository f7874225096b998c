-- uses: user_queries, header_rows
WITH production AS (
    SELECT CASE query_language WHEN 'xmla' THEN 'xmla' ELSE 'sql' END AS protocol, cube_name AS model, query_text,
           sha256(query_text) AS query_hash, max(query_id) AS source_query_id, count(*) AS num_queries,
           count(*) / sum(count(*)) OVER (PARTITION BY protocol, model) AS traffic_share
    FROM user_queries
    WHERE succeeded AND query_text IS NOT NULL AND cube_name IS NOT NULL
      AND query_language IN ('sql', 'installer_sql', 'xmla')
      AND planning_started > TIMESTAMPTZ '2024-01-10 00:00:00+00'
    GROUP BY protocol, model, query_text
)
SELECT * FROM production ANTI JOIN header_rows USING (protocol, model, query_hash)
