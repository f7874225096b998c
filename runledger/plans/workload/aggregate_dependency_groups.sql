WITH RECURSIVE uses AS (
    SELECT DISTINCT query_text, word AS name
    FROM (SELECT query_text, unnest(regexp_extract_all(subquery_text, '[A-Za-z0-9_]+')) AS word
          FROM queries JOIN subqueries USING (query_id))
    WHERE query_text IS NOT NULL AND starts_with(word, 'as_agg_')
), links AS (
    SELECT DISTINCT a.name AS one, b.name AS other FROM uses a JOIN uses b USING (query_text)
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT reachable.one, links.other FROM reachable JOIN links ON links.one = reachable.other
), grouped AS (
    SELECT * FROM uses JOIN (SELECT one AS name, min(other) AS group_id FROM reachable GROUP BY ALL) USING (name)
)
SELECT name AS aggregate_name, count(*) AS num_texts, group_id, group_aggregates, group_texts
FROM grouped
JOIN (SELECT group_id, count(DISTINCT name) AS group_aggregates, count(DISTINCT query_text) AS group_texts
      FROM grouped GROUP BY ALL) USING (group_id)
GROUP BY ALL
