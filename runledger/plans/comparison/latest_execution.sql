SELECT DISTINCT ON (run_id, test_name, model, query_hash, concurrent_users)
       run_key, run_id, test_name, model AS model_name, query_hash, concurrent_users, query_name,
       source_query_id AS query_id, status, duration_ms
-- Only headers that came from a log have a file and a line.
FROM (SELECT * FROM sql_headers UNION ALL BY NAME SELECT '' AS log_file, 0::BIGINT AS line_no WHERE false)
ORDER BY ts DESC, run_key DESC, log_file DESC, line_no DESC
