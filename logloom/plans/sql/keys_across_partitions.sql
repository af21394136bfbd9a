WITH spread AS (
    SELECT rec_key, partition_no, count(*) AS inside
    FROM person_log
    WHERE rec_key IS NOT NULL
    GROUP BY rec_key, partition_no
)
SELECT
    hex(rec_key) AS key_hex,
    count(*) AS partition_count,
    sum(inside)::BIGINT AS records,
    first(partition_no ORDER BY inside DESC, partition_no) AS main_partition,
    (sum(inside) - max(inside))::BIGINT AS stray_records
FROM spread
GROUP BY rec_key
HAVING count(*) > 1
