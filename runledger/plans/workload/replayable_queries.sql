-- uses: replayable_combinations
SELECT query_id, cube_name, project_id, query_language, sha256(query_text) AS query_hash,
       planning_started, elapsed_us, result_size, subquery_rows,
       count(*) AS combinations,
       coalesce(bool_or(regexp_matches(subquery_text, '(?s)as.agg.')), false) AS any_aggregate
FROM replayable_combinations
JOIN (SELECT query_id, count(*) AS subquery_rows FROM subqueries GROUP BY ALL) USING (query_id)
WHERE query_language IN ('sql', 'xmla')
GROUP BY ALL
