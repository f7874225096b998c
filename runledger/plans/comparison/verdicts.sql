-- uses: failed_queries, status_diff, count_parity, row_diff, response_diff
-- uses: latency_regression, session_latency_regression
WITH checks(protocol, check_name, table_name) AS (VALUES
    ('sql', 'failed', NULL), ('sql', 'status', NULL), ('sql', 'results', NULL), ('sql', 'latency', NULL),
    ('sql', 'log_counts', 'sql_logs'), ('sql', 'header_counts', 'sql_headers'), ('sql', 'detail_counts', 'sql_details'),
    ('xmla', 'failed', NULL), ('xmla', 'status', NULL), ('xmla', 'results', NULL), ('xmla', 'latency', NULL),
    ('xmla', 'header_counts', 'xmla_headers'), ('xmla', 'response_counts', 'xmla_responses')
), findings AS (
    SELECT pair_id, 'failed' AS check_name, 1 AS n FROM failed_queries
    UNION ALL SELECT pair_id, 'status', pair_count FROM status_diff
    UNION ALL SELECT pair_id, 'results', 1 FROM row_diff
    UNION ALL SELECT pair_id, 'results', 1 FROM response_diff
    UNION ALL SELECT pair_id, 'latency', 1 FROM latency_regression
    UNION ALL SELECT pair_id, 'latency', 1 FROM session_latency_regression
), counted AS (
    SELECT pair_id, check_name, protocol,
           CASE WHEN table_name IS NULL THEN coalesce(found, 0) WHEN agree THEN 0 ELSE 1 END::BIGINT AS violations
    FROM run_pairs
    JOIN checks USING (protocol)
    LEFT JOIN (SELECT pair_id, check_name, sum(n) AS found FROM findings GROUP BY ALL) USING (pair_id, check_name)
    LEFT JOIN (SELECT DISTINCT pair_id, table_name, passed AS agree FROM count_parity) USING (pair_id, table_name)
)
SELECT *, violations = 0 AS passed, max(violations) OVER (PARTITION BY pair_id) = 0 AS all_passed FROM counted
