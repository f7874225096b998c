-- uses: latest_execution
SELECT pair_id, a.model_name, a.query_name, a.query_id, a.query_hash, a.status, a.concurrent_users,
       a.duration_ms AS duration_a, b.duration_ms AS duration_b,
       -- Three exact decimals of the ratio are enough to decide the rounding to two.
       round((100000 * (duration_b::HUGEINT - duration_a) // duration_a)::DECIMAL(30) * 0.001, 2)::DOUBLE AS pct_diff,
       CASE WHEN pct_diff > 0 THEN 'SLOWER' ELSE 'FASTER' END AS perf_change
FROM run_pairs
JOIN latest_execution a ON a.run_id = run_a
JOIN latest_execution b ON b.run_id = run_b AND b.model_name = a.model_name AND b.query_hash = a.query_hash
WHERE protocol = 'sql' AND CASE WHEN duration_a <> 0 THEN abs(pct_diff) >= 70 END
