-- uses: executions, run_medians
SELECT pair_id, run_key, ts, model, query_hash, CASE status WHEN 'FAILED' THEN 'FAILED' ELSE 'SLOWER' END AS alert,
       duration_ms, median_ms AS baseline_ms
FROM executions b
JOIN run_medians a USING (protocol, model, query_hash)
JOIN run_pairs p ON p.protocol = a.protocol AND run_a = a.run_id AND run_b = b.run_id
WHERE status = 'FAILED' OR status = 'SUCCEEDED' AND 10 * duration_ms::HUGEINT >= 17 * median_ms::HUGEINT
