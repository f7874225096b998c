-- uses: header_rows
SELECT protocol, run_id, session_id, min(start_ms) AS began, max(end_ms) AS ended
FROM header_rows
WHERE session_id IS NOT NULL
GROUP BY ALL
