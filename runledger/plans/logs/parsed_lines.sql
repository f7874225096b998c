-- Every line with its kind and, for a record, a map of each key's first value.
-- uses: framed_lines
WITH written AS (
    SELECT log_file, line_no, unnest(found) AS field, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(message, '(?s)\w+=(''([^''\\]|\\.)*''|[^ '']+)') AS found FROM framed_lines)
    WHERE logger IN ('SqlLogger', 'XmlaLogger') AND array_to_string(found, ' ') = message
), firsts AS (
    SELECT log_file, line_no, split_part(field, '=', 1) AS key,
           arg_min(substr(field, strpos(field, '=') + 1), place) AS raw
    FROM written
    GROUP BY ALL
), decoded AS (
    SELECT *,
           CASE WHEN NOT starts_with(raw, '''') THEN raw
                ELSE coalesce(array_to_string(
                    [CASE piece WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13)
                                ELSE regexp_replace(piece, '^\\', '') END
                     FOR piece IN regexp_extract_all(raw[2:-2], '(?s)\\.|[^\\]+')], ''), '') END AS value
    FROM firsts
), records AS (
    SELECT log_file, line_no, map(list(key ORDER BY key), list(value ORDER BY key)) AS fields
    FROM decoded
    GROUP BY ALL
    HAVING count(*) FILTER (key IN ('run_id', 'run_key') AND value <> '') = 2
       AND bool_and(regexp_full_match(value, '-?\d{1,18}') OR key NOT IN (
           'session_id', 'duration_ms', 'start_ms', 'end_ms', 'concurrent_users', 'rows_returned', 'rownumber'))
)
SELECT *,
       CASE logger WHEN 'SqlLogger' THEN 'sql' WHEN 'XmlaLogger' THEN 'xmla' END AS protocol,
       CASE WHEN ts IS NULL THEN 'unframed' WHEN protocol IS NULL THEN 'other'
            WHEN fields IS NULL THEN 'malformed' ELSE 'record' END AS kind
FROM framed_lines LEFT JOIN records USING (log_file, line_no)
