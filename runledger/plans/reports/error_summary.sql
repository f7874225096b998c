-- uses: executions
SELECT protocol, run_id, regexp_replace(regexp_replace(error, '(?s)[\r\n].*', ''), '\d+', '#', 'g') AS signature,
       count(*) AS errors, count(*) / sum(count(*)) OVER (PARTITION BY protocol, run_id) AS share,
       count(DISTINCT query_hash) AS queries_hit, count(DISTINCT session_id) AS sessions_hit,
       min(ts) AS first_ts, max(ts) AS last_ts, first(error ORDER BY ts, run_key) AS example
FROM executions
WHERE error IS NOT NULL
GROUP BY protocol, run_id, signature
