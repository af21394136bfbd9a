SELECT
    partition_no,
    offset_no,
    make_timestamp(epoch_us(created_at)) AS created_at,
    hex(rec_key) AS key_hex,
    hex(rec_value) AS value_hex
FROM person_log
WHERE rec_key IS NOT NULL
QUALIFY offset_no = max(offset_no) OVER (PARTITION BY partition_no, rec_key)
    AND rec_value IS NOT NULL
