-- uses: archived_rows
WITH compared AS (
    SELECT pair_id, run_id = run_a AS in_a, run_id = run_b AS in_b, query_hash, query_name, status, count(*) AS n
    FROM run_pairs JOIN archived_rows USING (protocol)
    WHERE table_name IN ('sql_details', 'xmla_headers') AND run_id IN (run_a, run_b)
    GROUP BY ALL
)
SELECT pair_id, query_hash,
       a.query_name AS query_name_a, a.status AS status_a, b.query_name AS query_name_b, b.status AS status_b,
       CASE WHEN a.n IS NULL THEN 'Failed in B only (Query missing from A)'
            WHEN b.n IS NULL THEN 'Failed in A only (Query missing from B)'
            WHEN a.status = 'FAILED' AND b.status IS NOT NULL THEN 'Failed in A only'
            WHEN b.status = 'FAILED' AND a.status IS NOT NULL THEN 'Failed in B only'
            ELSE 'Status Mismatch' END AS failure_type,
       sum(coalesce(a.n, 1) * coalesce(b.n, 1))::BIGINT AS pair_count
FROM (SELECT * FROM compared WHERE in_a) a
FULL JOIN (SELECT * FROM compared WHERE in_b) b USING (pair_id, query_hash)
WHERE a.n * b.n IS NULL OR a.status IS DISTINCT FROM b.status
GROUP BY ALL
