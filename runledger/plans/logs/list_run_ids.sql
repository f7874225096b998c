WITH mentions AS (
    SELECT log_file, line_no, unnest(found) AS run_id, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(line, 'run_id=''([^'']+)''', 1) AS found FROM run_log_lines)
)
SELECT log_file, run_id,
       row_number() OVER (PARTITION BY log_file ORDER BY min([line_no, place])) AS position,
       min(line_no) AS first_line_no, count(*) AS mentions
FROM mentions
GROUP BY log_file, run_id
