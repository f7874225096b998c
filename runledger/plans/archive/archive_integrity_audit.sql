-- uses: header_rows, executions
WITH results AS (
    SELECT 'sql' AS protocol, run_key, count(*) AS stored, count(DISTINCT d) AS different
    FROM sql_details d GROUP BY ALL
    UNION ALL
    SELECT 'xmla', run_key, count(*), count(DISTINCT r) FROM xmla_responses r GROUP BY ALL
), issues AS (
    SELECT protocol, run_key, 'repeated_header' AS issue, count(*) - 1 AS amount FROM header_rows GROUP BY ALL
    UNION ALL
    SELECT protocol, run_key, 'repeated_result', stored - different FROM results
    UNION ALL
    SELECT protocol, run_key, 'no_header', different FROM results ANTI JOIN executions USING (protocol, run_key)
    UNION ALL
    SELECT protocol, run_key, 'row_count', coalesce(different, 0) - rows_returned
    FROM executions LEFT JOIN results USING (protocol, run_key)
    UNION ALL
    SELECT 'sql', run_key, 'row_gap', max(rownumber) - count(DISTINCT rownumber)
    FROM sql_details WHERE rownumber >= 1 GROUP BY ALL
    UNION ALL
    SELECT protocol, run_key, 'no_response', 1
    FROM executions ANTI JOIN results USING (protocol, run_key) WHERE protocol = 'xmla' AND status = 'SUCCEEDED'
    UNION ALL
    SELECT protocol, run_key, 'negative_duration', duration_ms FROM executions WHERE duration_ms < 0
)
SELECT * FROM issues WHERE amount <> 0
