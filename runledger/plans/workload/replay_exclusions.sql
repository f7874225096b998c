SELECT cube_name, query_language,
       CASE WHEN p.query_id IS NULL OR r.query_id IS NULL THEN 'incomplete'
            WHEN s.query_id IS NULL THEN 'no_subquery'
            WHEN (query_language IN ('sql', 'xmla')) IS NOT TRUE THEN 'language'
            WHEN (planning_started > TIMESTAMPTZ '2024-01-10 00:00:00+00') IS NOT TRUE THEN 'too_old'
            WHEN m.model IS NULL THEN 'model'
            WHEN service IS DISTINCT FROM 'user-query' THEN 'service'
            WHEN succeeded IS NOT TRUE THEN 'failed'
            WHEN (length(query_text) > 1) IS NOT TRUE THEN 'too_short'
            WHEN starts_with(query_text, '/* Virtual query to get the members of a level */')
              OR starts_with(query_text, '-- statement does not return rows') THEN 'housekeeping'
            ELSE 'kept' END AS reason,
       count(*) AS num_queries,
       count(DISTINCT query_text) AS distinct_texts
FROM queries q
LEFT JOIN (SELECT DISTINCT * FROM queries_planned) p ON p.query_id = q.query_id
LEFT JOIN (SELECT DISTINCT * FROM query_results) r ON r.query_id = q.query_id
LEFT JOIN (SELECT DISTINCT query_id FROM subqueries) s ON s.query_id = q.query_id
LEFT JOIN model_settings m ON m.model = p.cube_name
GROUP BY ALL
