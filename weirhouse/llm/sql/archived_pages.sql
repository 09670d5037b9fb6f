WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY html) AS original
    FROM pages
), judged AS (
    SELECT *, payload_bytes >= 1000 AND page_id IS DISTINCT FROM original AS revisits FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN original END AS refers_to,
       NULL::VARCHAR AS error
FROM judged
