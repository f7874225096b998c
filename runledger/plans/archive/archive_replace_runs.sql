-- uses: log_records, archived_rows
WITH afterwards AS (
    SELECT table_name, run_id, 'kept' AS origin, run_key, status
    FROM archived_rows ANTI JOIN log_records USING (protocol, run_id)
    UNION ALL
    SELECT unnest(table_names), run_id, 'replaced', run_key, status
    FROM log_records SEMI JOIN archived_rows USING (protocol, run_id)
    UNION ALL
    SELECT unnest(table_names), run_id, 'added', run_key, status
    FROM log_records ANTI JOIN archived_rows USING (protocol, run_id)
)
SELECT table_name, run_id, origin, count(*) AS row_count, count(DISTINCT run_key) AS run_keys,
       count(*) FILTER (status = 'FAILED') AS failed_rows
FROM afterwards
GROUP BY ALL
