-- The replay suite, given the records of the query files as the table ingested_workload.
-- uses: replayable_combinations
WITH mined AS (
    SELECT cube_name AS model, query_language AS protocol, query_text, count(*) AS times, max(query_id) AS query_id
    FROM replayable_combinations
    WHERE query_language IN ('sql', 'xmla') AND result_size > 0 AND elapsed_us <= 120000000
      AND NOT starts_with(query_text, '/* virtual query') AND NOT starts_with(query_text, ' --')
    GROUP BY ALL
), kept AS (
    SELECT *, position AS place FROM ingested_workload
    QUALIFY row_number() OVER (PARTITION BY model, protocol, query_text ORDER BY file_name, position) = 1
)
SELECT model, protocol,
       row_number() OVER (PARTITION BY model, protocol ORDER BY file_name NULLS LAST, place, query_text) AS position,
       coalesce(query_name, sha256(query_text)) AS query_name, coalesce(query_id, source_query_id) AS source_query_id,
       query_text, sha256(query_text) AS query_hash,
       CASE WHEN file_name IS NULL THEN 'mined' WHEN times IS NULL THEN 'file' ELSE 'both' END AS origin,
       coalesce(times, 0) AS num_times
FROM mined FULL JOIN kept USING (model, protocol, query_text)
