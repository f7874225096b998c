-- uses: parsed_lines
WITH judged AS (
    SELECT log_file, kind,
           row_number() OVER (PARTITION BY line ORDER BY log_file, line_no) > 1 AS seen_before,
           (epoch_ms(max(ts) OVER (PARTITION BY log_file, fields['run_id'] ORDER BY line_no))
               - epoch_ms(ts)) // 1000 AS lag_s
    FROM parsed_lines
)
SELECT log_file, count(*) AS lines,
       count(*) FILTER (kind = 'record') AS records,
       count(*) FILTER (kind = 'malformed') AS malformed,
       count(*) FILTER (kind = 'other') AS other,
       count(*) FILTER (kind = 'unframed') AS unframed,
       count(*) FILTER (kind = 'record' AND seen_before) AS repeated,
       count(*) FILTER (kind = 'record' AND lag_s > 120) AS late,
       max(lag_s) FILTER (kind = 'record') AS max_lag_s
FROM judged
GROUP BY ALL
