WITH sums AS (
    SELECT model, query_hash, count(*) AS n, count(DISTINCT x) AS load_levels,
           sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(x * y) AS sxy
    FROM (SELECT DISTINCT *, concurrent_users::HUGEINT AS x, duration_ms::HUGEINT AS y FROM sql_headers)
    WHERE status = 'SUCCEEDED' AND model IS NOT NULL AND query_hash IS NOT NULL AND x + y IS NOT NULL
    GROUP BY ALL
    HAVING load_levels > 1
)
SELECT model, query_hash, n AS executions, load_levels,
       (sy * sxx - sx * sxy) / (n * sxx - sx * sx) AS intercept_ms,
       (n * sxy - sx * sy) / (n * sxx - sx * sx) AS ms_per_user,
       intercept_ms + 500 * ms_per_user AS projected_ms
FROM sums
