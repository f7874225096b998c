SELECT run_key, h.run_id, h.model, h.query_name, h.source_query_id, h.query_hash, h.status, h.session_id,
       test_name, concurrent_users, ts AS header_ts, duration_ms AS header_duration_ms, rownumber, row_hash
FROM sql_headers h LEFT JOIN sql_details USING (run_key)
