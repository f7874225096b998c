-- uses: executions, run_order
WITH per_run AS (
    SELECT protocol, model, query_hash, run_id, place, count(*) AS n, count(*) FILTER (status = 'FAILED') AS failed,
           lag(failed > 0) OVER (PARTITION BY protocol, model, query_hash ORDER BY place) AS failed_before
    FROM executions JOIN run_order USING (protocol, run_id)
    WHERE query_hash IS NOT NULL AND status IN ('SUCCEEDED', 'FAILED')
    GROUP BY protocol, model, query_hash, run_id, place
)
SELECT protocol, model, query_hash, sum(n)::BIGINT AS executions, sum(failed)::BIGINT AS failures, count(*) AS runs,
       count(*) FILTER (failed > 0) AS failing_runs,
       count(*) FILTER (failed > 0 AND failed < n) AS mixed_runs,
       count(*) FILTER ((failed > 0) <> failed_before) AS flips,
       arg_min(run_id, place) FILTER (failed > 0) AS first_failing_run,
       CASE WHEN arg_max(failed = n, place) THEN 'broken' WHEN mixed_runs > 0 THEN 'flaky' ELSE 'recovered' END AS state
FROM per_run
GROUP BY protocol, model, query_hash
HAVING failures > 0
