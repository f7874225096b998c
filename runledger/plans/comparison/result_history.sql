-- uses: run_order
WITH row_sets AS (
    SELECT run_key, count(*) AS n, count(*) FILTER (length(row_hash) = 64) AS hashed,
           string_agg(row_hash, '' ORDER BY row_hash) AS whole
    FROM (SELECT DISTINCT * FROM sql_details)
    GROUP BY run_key
), complete AS (
    SELECT 'sql' AS protocol, h.*, coalesce(whole, '') AS whole
    FROM sql_headers h LEFT JOIN row_sets USING (run_key)
    WHERE rows_returned = coalesce(n, 0) AND rows_returned = coalesce(hashed, 0)
    UNION ALL BY NAME
    SELECT 'xmla' AS protocol, h.*, response_hash AS whole, nullif(body_hash, 'REDACTED') AS body
    FROM xmla_headers h JOIN xmla_responses USING (run_key)
    WHERE response_hash IS NOT NULL
), chosen AS (
    SELECT * FROM complete JOIN run_order USING (protocol, run_id)
    WHERE status = 'SUCCEEDED' AND model IS NOT NULL AND query_hash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY protocol, model, query_hash, run_id ORDER BY run_key DESC) = 1
), compared AS (
    SELECT *, CASE WHEN count(body) OVER one_query = count(*) OVER one_query THEN body ELSE whole END AS result
    FROM chosen
    WINDOW one_query AS (PARTITION BY protocol, model, query_hash)
), remembered AS (
    SELECT *, list(result) OVER (PARTITION BY protocol, model, query_hash ORDER BY place) AS so_far FROM compared
)
SELECT protocol, model, query_hash, run_id, run_key, len(so_far) AS run_number,
       len(list_distinct(so_far[:list_position(so_far, result)])) AS result_version,
       CASE WHEN run_number = 1 THEN 'first' WHEN so_far[-2] = result THEN 'same'
            WHEN list_position(so_far, result) = run_number THEN 'new' ELSE 'reverted' END AS change
FROM remembered
