SELECT sha256(query_text) AS query_hash, md5(query_text) AS legacy_hash, query_text,
       count(*) AS times_seen, max(query_id) AS source_query_id
FROM queries
WHERE query_text IS NOT NULL
GROUP BY ALL
