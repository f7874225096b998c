-- uses: log_records, header_rows
WITH versions AS (
    SELECT *, false AS logged FROM header_rows
    UNION ALL BY NAME
    SELECT *, true AS logged FROM log_records WHERE table_names <> ['sql_details']
)
SELECT protocol, run_key, run_id, ts, query_hash, status, session_id, duration_ms,
       CASE WHEN bool_and(logged) OVER execution THEN 'inserted' WHEN logged THEN 'updated' ELSE 'kept' END AS action
FROM versions
WINDOW execution AS (PARTITION BY protocol, run_key)
QUALIFY row_number() OVER (execution ORDER BY ts DESC, logged DESC, log_file DESC, line_no DESC) = 1
