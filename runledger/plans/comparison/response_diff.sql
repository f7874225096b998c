-- uses: pair_sides, detect_redaction
WITH compared AS (
    SELECT pair_id, other_run, r.*,
           CASE WHEN redacted THEN 'response' ELSE 'body' END AS hash_kind,
           CASE WHEN redacted THEN response_hash ELSE body_hash END AS compared_hash
    FROM pair_sides JOIN xmla_responses r USING (run_id) JOIN detect_redaction baseline ON baseline.run_id = run_a
    WHERE protocol = 'xmla'
)
SELECT DISTINCT c.pair_id, c.hash_kind, c.model AS model_name, c.query_name, c.source_query_id, c.query_hash,
       c.status, c.compared_hash
FROM compared c
ANTI JOIN compared other
       ON other.pair_id = c.pair_id AND other.run_id = c.other_run AND other.compared_hash = c.compared_hash
