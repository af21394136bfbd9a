WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original_id
    FROM pages
), marked AS (
    SELECT *, payload_bytes >= 1000 AND page_id IS DISTINCT FROM original_id AS is_revisit
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, original_id, NULL) AS refers_to
FROM marked
