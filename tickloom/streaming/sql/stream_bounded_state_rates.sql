WITH timed AS (
    SELECT topic, partition_no, epoch_us(arrived_at) AS arrival,
           coalesce(octet_length(msg_value), 0) AS size,
           time_bucket(INTERVAL 5 SECOND, make_timestamp(epoch_us(record_ts))) AS interval_start,
           if(epoch_us(record_ts) <= arrival + 5000000, epoch_us(record_ts), NULL) AS believed
    FROM deliveries
), judged AS (
    SELECT *, epoch_us(interval_start) + 65000000 AS closing,
           (max(believed) OVER earlier >= closing) IS TRUE AS dropped,
           (max(believed) OVER (PARTITION BY topic, partition_no) >= closing) IS TRUE AS closed
    FROM timed
    WINDOW earlier AS (PARTITION BY topic, partition_no ORDER BY arrival
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT topic, partition_no, interval_start, count(*) FILTER (NOT dropped) AS messages,
       coalesce(sum(size) FILTER (NOT dropped), 0)::BIGINT AS bytes,
       messages / 5 AS msg_per_s, bytes / 1048576 / 5 AS mb_per_s,
       count(*) FILTER (dropped) AS too_late, closed
FROM judged
GROUP BY topic, partition_no, interval_start, closed
