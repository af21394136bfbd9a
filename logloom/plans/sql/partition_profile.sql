WITH records AS (
    SELECT 'person_log' AS log_name, * FROM person_log
    UNION ALL SELECT 'text_log', * FROM text_log
    UNION ALL SELECT 'message_log', * FROM message_log
    UNION ALL SELECT 'subscriber_log', * FROM subscriber_log
    UNION ALL SELECT 'count_log', * FROM count_log
),
counted AS (
    SELECT *, count(rec_key) OVER (PARTITION BY log_name, partition_no, rec_key) AS key_records
    FROM records
)
SELECT
    log_name,
    partition_no,
    count(*) AS records,
    min(offset_no) AS first_offset,
    max(offset_no) AS last_offset,
    count(*) - count(rec_key) AS null_keys,
    count(*) - count(rec_value) AS tombstones,
    coalesce(sum(octet_length(rec_value)), 0)::BIGINT AS value_bytes,
    count(DISTINCT rec_key) AS distinct_keys,
    max(key_records) AS top_key_records
FROM counted
GROUP BY log_name, partition_no
