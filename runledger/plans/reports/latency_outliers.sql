-- uses: executions
WITH centred AS (
    SELECT protocol, run_key, run_id, query_hash, duration_ms, quantile_disc(duration_ms, 0.5) OVER alike AS median_ms
    FROM executions
    WHERE status = 'SUCCEEDED' AND query_hash IS NOT NULL AND duration_ms IS NOT NULL
    WINDOW alike AS (PARTITION BY protocol, run_id, query_hash)
    QUALIFY count(*) OVER alike >= 5
)
SELECT *,
       quantile_disc(abs(duration_ms - median_ms), 0.5) OVER (PARTITION BY protocol, run_id, query_hash) AS deviation_ms
FROM centred
QUALIFY duration_ms - median_ms > 5 * greatest(deviation_ms, 1)
