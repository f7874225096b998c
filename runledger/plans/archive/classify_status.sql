-- uses: executions
WITH judged AS (
    SELECT *, CASE WHEN error IS NULL THEN 'SUCCEEDED' ELSE 'FAILED' END AS by_error FROM executions
)
SELECT protocol, run_key, run_id, e.status AS logged_status, by_error AS status,
       CASE WHEN e.status = by_error THEN 'none'
            WHEN e.status = 'FAILED' AND EXISTS (
                SELECT 1 FROM executions x
                WHERE x.protocol = e.protocol AND x.run_id = e.run_id AND x.session_id = e.session_id
                  AND x.error IS NOT NULL AND x.start_ms < e.start_ms) THEN 'after_failure'
            WHEN e.status = 'FAILED' AND rows_returned = 0 THEN 'empty_result'
            ELSE 'other' END AS correction
FROM judged e
