-- uses: header_rows
SELECT pair_id, protocol, run_id, run_key, model, query_name, source_query_id, query_hash, session_id, ts,
       duration_ms, error
FROM run_pairs JOIN header_rows USING (protocol)
WHERE run_id IN (run_a, run_b) AND status = 'FAILED'
