-- The columns that all four run tables have, with each row's protocol and table.
SELECT 'sql' AS protocol, 'sql_headers' AS table_name, run_id, run_key, model, query_name, query_hash, status
FROM sql_headers
UNION ALL SELECT 'sql', 'sql_details', run_id, run_key, model, query_name, query_hash, status FROM sql_details
UNION ALL SELECT 'xmla', 'xmla_headers', run_id, run_key, model, query_name, query_hash, status FROM xmla_headers
UNION ALL SELECT 'xmla', 'xmla_responses', run_id, run_key, model, query_name, query_hash, status FROM xmla_responses
