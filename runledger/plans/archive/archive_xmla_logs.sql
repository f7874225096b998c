-- uses: log_records
SELECT log_file, line_no, ts, run_key, run_id, model, query_name, source_query_id, query_hash, status, session_id,
       duration_ms, start_ms, end_ms, error, list_contains(table_names, 'xmla_responses') AS has_response,
       response_hash, body_hash
FROM log_records
WHERE protocol = 'xmla'
