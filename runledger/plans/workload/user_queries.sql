-- Each planned and finished query of a user, once.
SELECT DISTINCT *, epoch_us(finished) - epoch_us(planning_started) AS elapsed_us
FROM queries JOIN queries_planned USING (query_id) JOIN query_results USING (query_id)
WHERE service = 'user-query'
