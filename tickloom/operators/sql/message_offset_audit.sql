WITH timed AS (
    SELECT *, max(epoch_us(record_ts)) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset)
              - epoch_us(record_ts) AS late_us
    FROM messages
)
SELECT topic, partition_no, count(*) AS deliveries, count(DISTINCT msg_offset) AS messages,
       count(*) - count(DISTINCT msg_offset) AS redelivered,
       min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - count(DISTINCT msg_offset) AS missing_offsets,
       count(DISTINCT msg_offset) FILTER (late_us > 0) AS late_messages,
       max(late_us) / 1e6 AS max_late_seconds
FROM timed
GROUP BY topic, partition_no
