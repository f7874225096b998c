WITH results AS (
    SELECT run_id, model, query_hash, run_key, list(row_hash ORDER BY rownumber) AS hashes
    FROM (SELECT DISTINCT * FROM sql_details)
    WHERE status = 'SUCCEEDED' AND query_hash IS NOT NULL
    GROUP BY ALL
    HAVING count(row_hash) = count(*)
)
SELECT run_id, model, query_hash, count(*) AS executions,
       count(DISTINCT hashes) AS ordered_variants,
       count(DISTINCT list_sort(hashes)) AS content_variants,
       CASE content_variants WHEN 1 THEN 'order' ELSE 'content' END AS instability
FROM results
GROUP BY run_id, model, query_hash
HAVING ordered_variants > 1
