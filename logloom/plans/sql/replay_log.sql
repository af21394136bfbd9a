WITH saved AS (
    SELECT group_name, topic, partition_no, next_offset AS saved_offset
    FROM consumer_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, partition_no ORDER BY commit_id DESC
    ) = 1
),
subscriptions AS (SELECT DISTINCT group_name, topic FROM consumer_commits)
SELECT group_name, partition_no, offset_no, hex(rec_key) AS key_hex, hex(rec_value) AS value_hex
FROM message_log
JOIN subscriptions USING (topic)
LEFT JOIN saved USING (group_name, topic, partition_no)
WHERE coalesce(offset_no >= saved_offset, true)
