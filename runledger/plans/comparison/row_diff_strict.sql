SELECT pair_id, model, query_hash, row_hash,
       count(*) FILTER (run_id = run_a) AS count_a,
       count(*) FILTER (run_id = run_b) AS count_b,
       CASE WHEN count_a > count_b THEN 'A' ELSE 'B' END AS side
FROM run_pairs JOIN (SELECT DISTINCT * FROM sql_details) ON run_id IN (run_a, run_b)
WHERE protocol = 'sql'
GROUP BY pair_id, model, query_hash, row_hash
HAVING count_a <> count_b
