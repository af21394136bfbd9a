WITH records AS (
    SELECT 'person_log' AS log_name, * FROM person_log
    UNION ALL SELECT 'text_log', * FROM text_log
    UNION ALL SELECT 'message_log', * FROM message_log
    UNION ALL SELECT 'subscriber_log', * FROM subscriber_log
    UNION ALL SELECT 'count_log', * FROM count_log
),
ranked AS (
    SELECT
        log_name,
        octet_length(rec_value) AS approx_bytes,
        row_number() OVER (PARTITION BY log_name ORDER BY octet_length(rec_value)) AS place,
        count(*) OVER (PARTITION BY log_name) AS value_count,
        unnest([500, 900, 990, 999]) AS per_mille
    FROM records
    WHERE rec_value IS NOT NULL
)
SELECT log_name, per_mille, value_count, approx_bytes
FROM ranked
WHERE place = ceil(value_count * per_mille / 1000)
