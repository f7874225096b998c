WITH medians AS (
    SELECT run_id, test_name, model, query_hash, concurrent_users, count(*) AS n,
           list(duration_ms ORDER BY duration_ms)[(count(*) + 1) // 2] AS median
    FROM (SELECT DISTINCT * FROM sql_headers)
    WHERE status = 'SUCCEEDED' AND duration_ms > 0
    GROUP BY ALL
)
SELECT pair_id, test_name, model, query_hash, concurrent_users,
       a.n AS count_a, b.n AS count_b, a.median AS median_a, b.median AS median_b,
       round((100000 * (median_b::HUGEINT - median_a) // median_a)::DECIMAL(30) * 0.001, 2)::DOUBLE AS pct_diff,
       CASE WHEN pct_diff >= 70 THEN 'SLOWER' WHEN pct_diff <= -70 THEN 'FASTER' ELSE 'SAME' END AS perf_change
FROM medians a
JOIN medians b USING (test_name, model, query_hash, concurrent_users)
JOIN run_pairs ON protocol = 'sql' AND run_a = a.run_id AND run_b = b.run_id
