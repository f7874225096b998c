-- uses: replayable_combinations
SELECT service, query_language, query_text AS inbound_text,
       max(query_id) AS source_query_id,
       max(subquery_text) AS outbound_text,
       cube_name, project_id,
       coalesce(regexp_matches(max(subquery_text), '(?s)as.agg.'), false) AS used_agg,
       count(*) AS num_times,
       avg(elapsed_us) / 1e6 AS elapsed_time_in_seconds,
       avg(result_size) AS avg_result_size
FROM replayable_combinations
GROUP BY ALL
