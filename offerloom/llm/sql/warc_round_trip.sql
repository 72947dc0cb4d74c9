-- Each page's payload size and base-32 SHA-1, and the page with the largest id that has the same payload.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, CAST(CAST(unhex(sha1(payload)) AS BIT) AS VARCHAR) AS bits FROM pages
), compared AS (
    SELECT *, nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to FROM payloads
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + CAST('0b' || bits[i:i + 4] AS INT)] FOR i IN range(1, 160, 5)], ''
       ) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type,
       refers_to
FROM compared
