-- Every combination of the four history tables' rows that passes the rules common to both editions.
SELECT *, epoch_us(finished) - epoch_us(planning_started) AS elapsed_us
FROM queries
JOIN queries_planned USING (query_id)
JOIN query_results USING (query_id)
JOIN subqueries USING (query_id)
WHERE service = 'user-query'
  AND succeeded
  AND cube_name IN (SELECT model FROM model_settings)
  AND planning_started > TIMESTAMPTZ '2024-01-10 00:00:00+00'
  AND length(query_text) > 1
  AND NOT starts_with(query_text, '/* Virtual query to get the members of a level */')
  AND NOT starts_with(query_text, '-- statement does not return rows')
