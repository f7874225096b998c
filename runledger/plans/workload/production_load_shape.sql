-- uses: user_queries
WITH spans AS (
    SELECT cube_name, epoch_us(planning_started) AS began, epoch_us(finished) AS ended,
           began // 3600000000 * 3600000000 AS hour
    FROM user_queries
    WHERE planning_started IS NOT NULL
), seconds AS (
    SELECT cube_name, hour, count(*) AS arrivals FROM spans GROUP BY cube_name, hour, began // 1000000
), levels AS (
    SELECT i.cube_name, i.hour, count(s.began) AS running
    FROM (SELECT cube_name, hour, began AS instant FROM spans UNION SELECT cube_name, hour, hour FROM spans) i
    LEFT JOIN spans s ON s.cube_name IS NOT DISTINCT FROM i.cube_name AND s.began <= instant AND instant < s.ended
    GROUP BY i.cube_name, i.hour, instant
)
SELECT cube_name, to_timestamp(hour // 1000000) AS hour_start,
       sum(arrivals)::BIGINT AS arrivals,
       max(arrivals) AS peak_per_second,
       (SELECT max(running) FROM levels l
        WHERE l.cube_name IS NOT DISTINCT FROM seconds.cube_name AND l.hour = seconds.hour) AS peak_running
FROM seconds
GROUP BY cube_name, hour
