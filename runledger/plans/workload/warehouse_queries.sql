-- The successful user queries that have subqueries, and whether any of those read a pre-aggregated table.
-- uses: user_queries
SELECT *
FROM user_queries
JOIN (SELECT query_id, coalesce(bool_or(regexp_matches(subquery_text, '(?s)as.agg.')), false) AS hit
      FROM subqueries GROUP BY ALL) USING (query_id)
WHERE succeeded
