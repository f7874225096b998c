-- uses: log_records
SELECT log_file, line_no, CASE WHEN rownumber IS NULL THEN 'header' ELSE 'detail' END AS kind, ts,
       run_key, run_id, model, query_name, source_query_id, query_hash, status, session_id, duration_ms, start_ms,
       end_ms, error, test_name, concurrent_users, rows_returned, rownumber, row_hash, row_text
FROM log_records
WHERE protocol = 'sql'
