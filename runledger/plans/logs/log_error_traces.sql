-- uses: parsed_lines
WITH owned AS (
    SELECT *, max(line_no) FILTER (ts IS NOT NULL) OVER (PARTITION BY log_file ORDER BY line_no) AS event_line
    FROM parsed_lines
)
SELECT e.log_file, e.line_no, e.ts,
       e.fields['run_id'] AS run_id, e.fields['run_key'] AS run_key, e.fields['error'] AS error,
       count(t.line) AS trace_lines, string_agg(t.line, chr(10) ORDER BY t.line_no) AS trace
FROM owned e
LEFT JOIN (SELECT * FROM owned WHERE ts IS NULL AND line <> '') t
       ON t.log_file = e.log_file AND t.event_line = e.line_no
WHERE e.level = 'ERROR'
GROUP BY ALL
