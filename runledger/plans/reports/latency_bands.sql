-- uses: executions
SELECT protocol, run_id, query_name,
       CASE WHEN status = 'FAILED' THEN 'failed'
            WHEN status IS DISTINCT FROM 'SUCCEEDED' OR duration_ms IS NULL THEN 'unknown'
            WHEN duration_ms >= 6000 THEN 'slow' WHEN duration_ms >= 1000 THEN 'medium' ELSE 'fast' END AS band,
       count(*) AS executions,
       count(*) / sum(count(*)) OVER (PARTITION BY protocol, run_id, query_name) AS share,
       sum(count(*)) OVER (PARTITION BY protocol, run_id, band)
           / sum(count(*)) OVER (PARTITION BY protocol, run_id) AS run_share
FROM executions
GROUP BY protocol, run_id, query_name, band
