-- uses: failed_queries, status_diff, count_parity, row_diff, response_diff
-- uses: latency_regression, session_latency_regression
WITH count_checks(protocol, check_name, table_name) AS (VALUES
    ('sql', 'log_counts', 'sql_logs'), ('sql', 'header_counts', 'sql_headers'), ('sql', 'detail_counts', 'sql_details'),
    ('xmla', 'header_counts', 'xmla_headers'), ('xmla', 'response_counts', 'xmla_responses')
), found AS (
    SELECT pair_id, 'failed' AS check_name, run_id, run_key, model, query_name, query_hash, session_id, error AS detail
    FROM failed_queries
    UNION ALL BY NAME
    SELECT pair_id, 'status' AS check_name, coalesce(query_name_a, query_name_b) AS query_name, query_hash,
           failure_type AS detail, pair_count
    FROM status_diff
    UNION ALL BY NAME
    SELECT pair_id, 'results' AS check_name, model_name AS model, query_name, query_hash, session_id, rownumber,
           row_hash AS detail
    FROM row_diff
    UNION ALL BY NAME
    SELECT pair_id, 'results' AS check_name, model_name AS model, query_name, query_hash, compared_hash AS detail
    FROM response_diff
    UNION ALL BY NAME
    SELECT pair_id, 'latency' AS check_name, model_name AS model, query_name, query_hash, simulation_user AS session_id,
           perf_change AS detail, duration_a AS value_a, duration_b AS value_b, pct_diff
    FROM (FROM latency_regression UNION ALL BY NAME FROM session_latency_regression)
    UNION ALL BY NAME
    SELECT pair_id, check_name,
           coalesce(sum(num_queries) FILTER (run_id = run_a), 0)::BIGINT AS value_a,
           coalesce(sum(num_queries) FILTER (run_id = run_b), 0)::BIGINT AS value_b
    FROM run_pairs JOIN count_checks USING (protocol) LEFT JOIN count_parity USING (pair_id, table_name)
    GROUP BY pair_id, check_name
    HAVING bool_or(passed) IS NOT TRUE
), sized AS (
    SELECT *, coalesce(pair_count, 1)::BIGINT AS violations,
           abs(coalesce(pct_diff, value_a::DOUBLE - value_b, violations))::DOUBLE AS magnitude
    FROM found
)
SELECT pair_id, check_name,
       rank() OVER (PARTITION BY pair_id, check_name ORDER BY magnitude DESC, query_hash NULLS LAST) AS position,
       run_id, run_key, model, query_name, query_hash, session_id, rownumber, detail, value_a, value_b, violations,
       magnitude
FROM sized
