WITH chosen AS (
    SELECT run_id, model, query_hash,
           regexp_extract_all(arg_max(response, run_key), '<Cell CellOrdinal="\d{1,9}"><Value>[^<]*</Value>') AS found
    FROM xmla_responses
    WHERE response <> 'REDACTED'
    GROUP BY ALL
), cells AS (
    SELECT run_id, model, query_hash, split_part(cell, '"', 2)::BIGINT AS cell_ordinal,
           arg_min(regexp_extract(cell, '<Value>([^<]*)', 1), place) AS value
    FROM (SELECT *, unnest(found) AS cell, generate_subscripts(found, 1) AS place FROM chosen)
    GROUP BY ALL
)
SELECT pair_id, c.model, c.query_hash, cell_ordinal,
       max(value) FILTER (c.run_id = run_a) AS value_a,
       max(value) FILTER (c.run_id = run_b) AS value_b
FROM run_pairs
JOIN chosen a ON a.run_id = run_a
JOIN chosen b ON b.run_id = run_b AND b.model = a.model AND b.query_hash = a.query_hash
JOIN cells c ON c.model = a.model AND c.query_hash = a.query_hash AND c.run_id IN (run_a, run_b)
WHERE protocol = 'xmla'
GROUP BY ALL
HAVING value_a IS DISTINCT FROM value_b
