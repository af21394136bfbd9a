WITH clocked AS (
    SELECT
        partition_no,
        offset_no,
        epoch_us(created_at) AS created,
        max(epoch_us(created_at)) OVER (
            PARTITION BY partition_no ORDER BY offset_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS clock
    FROM person_log
)
SELECT
    partition_no,
    offset_no,
    make_timestamp(created) AS created_at,
    make_timestamp(clock) AS partition_clock,
    clock - created AS late_micros
FROM clocked
WHERE clock - created > 10 * 60 * 1000000
