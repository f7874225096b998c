-- uses: warehouse_queries
SELECT cube_name, make_timestamp(epoch_us(planning_started))::DATE AS day,
       count(*) AS num_queries,
       count(*) FILTER (hit) AS hits,
       avg(hit::INT) AS hit_rate,
       avg(elapsed_us) FILTER (hit) / 1e6 AS hit_seconds,
       avg(elapsed_us) FILTER (NOT hit) / 1e6 AS miss_seconds
FROM warehouse_queries
WHERE planning_started IS NOT NULL
GROUP BY ALL
