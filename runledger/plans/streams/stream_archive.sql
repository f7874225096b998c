-- uses: log_records
SELECT unnest(table_names) AS table_name, log_file, line_no, ts, run_id, run_key, query_hash, status,
       CASE protocol WHEN 'sql' THEN rownumber END AS rownumber
FROM log_records
