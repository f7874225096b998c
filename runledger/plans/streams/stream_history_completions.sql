SELECT DISTINCT p.query_id, cube_name, planning_started,
       CASE WHEN r.query_id IS NULL THEN 'unanswered' WHEN succeeded IS NULL THEN 'unknown'
            WHEN succeeded THEN 'succeeded' ELSE 'failed' END AS outcome,
       epoch_us(finished) - epoch_us(planning_started) AS elapsed_us
FROM queries_planned p
LEFT JOIN query_results r
       ON r.query_id = p.query_id AND epoch_us(finished) - epoch_us(planning_started) BETWEEN 0 AND 120000000
WHERE planning_started IS NOT NULL
