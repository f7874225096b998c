WITH counted AS (
    SELECT query_id,
           (SELECT count(*) FROM queries t WHERE t.query_id = ids.query_id) AS query_rows,
           (SELECT count(*) FROM queries_planned t WHERE t.query_id = ids.query_id) AS plan_rows,
           (SELECT count(*) FROM query_results t WHERE t.query_id = ids.query_id) AS result_rows,
           (SELECT count(*) FROM subqueries t WHERE t.query_id = ids.query_id) AS subquery_rows
    FROM (SELECT query_id FROM queries UNION SELECT query_id FROM queries_planned
          UNION SELECT query_id FROM query_results UNION SELECT query_id FROM subqueries) ids
)
SELECT DISTINCT counted.*, cube_name, planning_started, finished,
       CASE 0 WHEN query_rows THEN 'orphan' WHEN plan_rows THEN 'unplanned' WHEN result_rows THEN 'unfinished'
              WHEN subquery_rows THEN 'no_subquery' ELSE 'complete' END AS state
FROM counted LEFT JOIN queries_planned USING (query_id) LEFT JOIN query_results USING (query_id)
