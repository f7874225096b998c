-- uses: run_medians, run_order
WITH followed AS (
    SELECT *, row_number() OVER history AS run_number, lag(median_ms) OVER history AS previous_ms,
           first(median_ms) OVER history AS first_ms
    FROM run_medians JOIN run_order USING (protocol, run_id)
    WINDOW history AS (PARTITION BY protocol, model, query_hash ORDER BY place)
)
SELECT protocol, model, query_hash, run_id, run_number, executions, median_ms, previous_ms,
       100 * (median_ms::HUGEINT - first_ms) / first_ms AS pct_vs_first,
       run_number IS NOT DISTINCT FROM min(run_number) FILTER (10 * median_ms::HUGEINT >= 17 * first_ms::HUGEINT)
           OVER (PARTITION BY protocol, model, query_hash) AS first_regression
FROM followed
