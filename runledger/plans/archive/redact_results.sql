WITH results AS (
    SELECT 'sql' AS protocol, run_key, rownumber, model, row_text AS raw, row_hash AS result_hash, NULL AS body
    FROM sql_details
    UNION ALL
    SELECT 'xmla', run_key, NULL, model, response, response_hash, body_hash FROM xmla_responses
)
SELECT protocol, run_key, rownumber, model, redact IS NOT FALSE AS redacted,
       CASE WHEN redacted THEN 'REDACTED' ELSE raw END AS payload,
       result_hash,
       CASE WHEN redacted AND protocol = 'xmla' THEN 'REDACTED' ELSE body END AS body_hash
FROM results LEFT JOIN model_settings USING (model)
