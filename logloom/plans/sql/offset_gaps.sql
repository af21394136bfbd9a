WITH records AS (
    SELECT 'person_log' AS log_name, * FROM person_log
    UNION ALL SELECT 'text_log', * FROM text_log
    UNION ALL SELECT 'message_log', * FROM message_log
    UNION ALL SELECT 'subscriber_log', * FROM subscriber_log
    UNION ALL SELECT 'count_log', * FROM count_log
)
SELECT
    log_name,
    partition_no,
    lag(offset_no) OVER (PARTITION BY log_name, partition_no ORDER BY offset_no) + 1 AS first_missing,
    offset_no - 1 AS last_missing,
    offset_no - first_missing AS missing_offsets
FROM records
QUALIFY missing_offsets > 0
