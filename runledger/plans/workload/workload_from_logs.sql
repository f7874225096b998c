-- uses: parsed_lines
WITH headers AS (
    SELECT protocol, fields['run_id'] AS run_id, fields['model'] AS model, fields['query_hash'] AS query_hash, fields,
           row_number() OVER (ORDER BY fields['start_ms']::BIGINT NULLS LAST, log_file, line_no) AS place
    FROM parsed_lines
    WHERE kind = 'record' AND (protocol = 'xmla' OR fields['rownumber'] IS NULL) AND fields['query_hash'] IS NOT NULL
), texts AS (
    SELECT DISTINCT query_hash, fields['query_text'] AS query_text
    FROM headers
    WHERE sha256(fields['query_text']) = query_hash
), listed AS (
    SELECT protocol, run_id, model, query_hash, min(place) AS first_place, arg_min(fields, place) AS first_fields,
           count(DISTINCT fields['run_key']) AS executions
    FROM headers
    GROUP BY ALL
)
SELECT protocol, run_id, model, query_hash,
       row_number() OVER (PARTITION BY protocol, run_id, model ORDER BY first_place) AS position,
       first_fields['query_name'] AS query_name, first_fields['source_query_id'] AS source_query_id, query_text,
       executions
FROM listed LEFT JOIN texts USING (query_hash)
