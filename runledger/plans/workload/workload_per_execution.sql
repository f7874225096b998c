-- uses: replayable_queries
SELECT max(query_id) AS source_query_id, r.query_language, query_text AS inbound_text, cube_name, project_id,
       count(*) AS num_executions,
       sum(combinations)::BIGINT AS num_times,
       count(*) FILTER (any_aggregate) AS agg_executions,
       avg(elapsed_us) / 1e6 AS elapsed_time_in_seconds,
       avg(result_size) AS avg_result_size
FROM replayable_queries r JOIN queries USING (query_id)
GROUP BY ALL
