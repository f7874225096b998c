-- uses: log_records
SELECT * EXCLUDE (protocol) FROM log_records WHERE list_contains(table_names, 'sql_details')
