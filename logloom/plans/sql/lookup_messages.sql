SELECT DISTINCT
    lookup_id,
    CASE WHEN msg_id IS NULL THEN 404 ELSE 200 END AS status_code,
    msg_id,
    msg_from,
    msg_to,
    msg_text
FROM lookups
LEFT JOIN message_store ON wanted = msg_id
WHERE lookup_kind = 'message'
