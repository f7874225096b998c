-- uses: parsed_lines
SELECT log_file, line_no, protocol, kind, ts,
       fields['run_key'] AS run_key, fields['run_id'] AS run_id, fields['model'] AS model,
       fields['query_name'] AS query_name, fields['source_query_id'] AS source_query_id,
       fields['query_hash'] AS query_hash, fields['status'] AS status, fields['session_id']::BIGINT AS session_id,
       fields['duration_ms']::BIGINT AS duration_ms, fields['start_ms']::BIGINT AS start_ms,
       fields['end_ms']::BIGINT AS end_ms, fields['error'] AS error, fields['test_name'] AS test_name,
       fields['concurrent_users']::BIGINT AS concurrent_users, fields['rows_returned']::BIGINT AS rows_returned,
       fields['rownumber']::BIGINT AS rownumber, fields['row_hash'] AS row_hash, fields['row_text'] AS row_text,
       fields['response_hash'] AS response_hash, fields['response'] AS response
FROM parsed_lines
WHERE protocol IS NOT NULL
