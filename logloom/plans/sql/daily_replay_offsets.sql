WITH dated AS (
    SELECT partition_no, offset_no, make_timestamp(epoch_us(created_at))::DATE AS created_on
    FROM message_log
),
every_day AS (
    SELECT
        partition_no,
        unnest((SELECT list(DISTINCT created_on) FROM dated WHERE created_on IS NOT NULL)) AS replay_day
    FROM dated
    GROUP BY partition_no
),
starts AS (
    SELECT partition_no, replay_day, min(offset_no) FILTER (created_on >= replay_day) AS start_offset
    FROM every_day
    JOIN dated USING (partition_no)
    GROUP BY partition_no, replay_day
)
SELECT
    partition_no,
    replay_day,
    start_offset,
    count(*) FILTER (offset_no >= start_offset) AS records_to_replay
FROM starts
JOIN dated USING (partition_no)
GROUP BY partition_no, replay_day, start_offset
