-- uses: executions, pair_sides
WITH timed AS (
    SELECT * FROM executions WHERE status = 'SUCCEEDED' AND duration_ms IS NOT NULL
), met AS (
    SELECT pair_id, model, query_hash, count(DISTINCT a.run_key) AS count_a, count(DISTINCT b.run_key) AS count_b,
           count(*) AS m, sum((sign(b.duration_ms - a.duration_ms) + 1) / 2) AS u
    FROM timed a
    JOIN timed b USING (protocol, model, query_hash)
    JOIN run_pairs p ON p.protocol = a.protocol AND run_a = a.run_id AND run_b = b.run_id
    GROUP BY ALL
), tied AS (
    SELECT pair_id, model, query_hash, count(*) AS durations, sum(t) AS n, sum(t * t * t - t) AS ties
    FROM (SELECT pair_id, model, query_hash, duration_ms, count(*) AS t
          FROM pair_sides JOIN timed USING (protocol, run_id) GROUP BY ALL)
    GROUP BY ALL
)
SELECT pair_id, model, query_hash, count_a, count_b, u / m AS prob_slower,
       CASE WHEN durations > 1 THEN (u - m / 2) / sqrt(m / 12 * (n + 1 - ties / (n * (n - 1)))) END AS z,
       coalesce(abs(z) >= 1.96, false) AS significant
FROM met JOIN tied USING (pair_id, model, query_hash)
WHERE count_a >= 3 AND count_b >= 3
