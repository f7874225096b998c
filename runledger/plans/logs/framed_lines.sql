WITH matched AS (
    SELECT *,
           regexp_extract(
               line,
               '(?s)^(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d) ([A-Z]+) +([A-Za-z0-9]+):(\d{1,9}) - (.*?) ?$',
               ['time', 'level', 'logger', 'source_line', 'message']
           ) AS part
    FROM run_log_lines
), dated AS (
    SELECT *, CASE WHEN part.time >= '0001' THEN try_cast(part.time || '+00' AS TIMESTAMPTZ) END AS ts FROM matched
)
SELECT log_file, line_no, line, ts,
       CASE WHEN ts IS NOT NULL THEN part.level END AS level,
       CASE WHEN ts IS NOT NULL THEN part.logger END AS logger,
       CASE WHEN ts IS NOT NULL THEN try_cast(part.source_line AS INT) END AS source_line,
       CASE WHEN ts IS NOT NULL THEN part.message END AS message
FROM dated
