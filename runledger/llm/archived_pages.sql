WITH payloads AS (
    SELECT page_id, encode(coalesce(max(html), '')) AS payload FROM pages WHERE page_id IS NOT NULL GROUP BY page_id
), digested AS (
    SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits, max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM payloads
)
SELECT page_id, octet_length(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[place:place + 4])::INT + 1] FOR place IN range(1, 160, 5)], ''
    ) AS payload_digest,
    if(page_id = response_id, 'response', 'revisit') AS record_type, nullif(response_id, page_id) AS refers_to
FROM digested
