WITH upgraded AS (
    SELECT DISTINCT run_key, rownumber, run_id,
           coalesce(new_hash, d.query_hash) AS query_hash,
           CASE WHEN d.row_hash = md5(row_text) THEN sha256(row_text) ELSE d.row_hash END AS row_hash
    FROM sql_details d
    LEFT JOIN (SELECT md5(query_text) AS old_hash, sha256(min(query_text)) AS new_hash FROM queries GROUP BY ALL)
           ON old_hash = d.query_hash
    WHERE length(d.query_hash) = 32 OR length(d.row_hash) = 32
)
SELECT *, length(query_hash) IS DISTINCT FROM 32 AND length(row_hash) IS DISTINCT FROM 32 AS complete FROM upgraded
