WITH records AS (
    SELECT 'person_log' AS log_name, * FROM person_log
    UNION ALL SELECT 'text_log', * FROM text_log
    UNION ALL SELECT 'message_log', * FROM message_log
    UNION ALL SELECT 'subscriber_log', * FROM subscriber_log
    UNION ALL SELECT 'count_log', * FROM count_log
),
saved AS (
    SELECT group_name, topic, partition_no, next_offset AS saved_offset
    FROM consumer_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, partition_no ORDER BY commit_id DESC
    ) = 1
),
subscriptions AS (SELECT DISTINCT group_name, topic FROM consumer_commits),
offered AS (
    SELECT *, coalesce(offset_no >= saved_offset, true) AS is_unread
    FROM records
    JOIN subscriptions USING (topic)
    LEFT JOIN saved USING (group_name, topic, partition_no)
)
SELECT
    group_name,
    topic,
    partition_no,
    saved_offset,
    max(offset_no) + 1 AS end_offset,
    count(*) FILTER (is_unread) AS unread_records,
    make_timestamp(min(epoch_us(created_at)) FILTER (is_unread)) AS oldest_unread_at
FROM offered
GROUP BY group_name, topic, partition_no, saved_offset
