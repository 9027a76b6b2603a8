-- What an archive of the pages must hold: one response per distinct payload, and revisits for the rest.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits, coalesce(nullif(url, ''), 'about:blank') AS url
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, place, 5))::INTEGER + 1] FOR place IN range(1, 160, 5)],
           '') AS payload_digest,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to,
       replace(replace(replace(replace(url, ' ', '%20'), chr(9), '%09'), chr(13), '%0D'), chr(10), '%0A') AS url
FROM payloads
