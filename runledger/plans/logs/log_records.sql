-- Every record with its response hashes, and the archive tables that it belongs to.
-- uses: parse_log_fields
SELECT * REPLACE (coalesce(response_hash, sha256(nullif(response, 'REDACTED'))) AS response_hash),
       CASE WHEN response = 'REDACTED' THEN 'REDACTED'
            ELSE sha256(nullif(regexp_extract(
                response, '(?s)<([^\s<>/:!?]+:)?Body(\s([^>]*[^>/])?)?>.*</([^\s<>/:!?]+:)?Body\s*>'), ''))
       END AS body_hash,
       CASE WHEN protocol = 'sql' AND rownumber IS NULL THEN ['sql_headers']
            WHEN protocol = 'sql' THEN ['sql_details']
            WHEN response IS NULL AND response_hash IS NULL THEN ['xmla_headers']
            ELSE ['xmla_headers', 'xmla_responses'] END AS table_names
FROM parse_log_fields
WHERE kind = 'record'
