-- uses: pair_sides
SELECT run_id, count(run_key) AS responses, count(nullif(body_hash, 'REDACTED')) AS usable, usable = 0 AS redacted
FROM (SELECT run_id FROM xmla_responses UNION SELECT run_id FROM pair_sides WHERE protocol = 'xmla')
LEFT JOIN xmla_responses USING (run_id)
GROUP BY run_id
