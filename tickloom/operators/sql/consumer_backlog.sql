WITH trips AS (
    SELECT topic, partition_no, make_timestamp(epoch_us(min(record_ts))) AS sent_at,
           make_timestamp(epoch_us(min(arrived_at))) AS received_at
    FROM deliveries
    GROUP BY topic, partition_no, msg_offset
), minutes AS (
    SELECT *, minute_start + INTERVAL 1 MINUTE AS minute_end
    FROM (SELECT topic, partition_no,
                 unnest(generate_series(date_trunc('minute', min(received_at)), max(received_at),
                                        INTERVAL 1 MINUTE)) AS minute_start
          FROM trips GROUP BY topic, partition_no)
), judged AS (
    SELECT *, sent_at < minute_end AND received_at >= minute_end
              AND sent_at >= received_at - INTERVAL 12 HOUR AS waits
    FROM minutes JOIN trips USING (topic, partition_no)
)
SELECT topic, partition_no, minute_start,
       count(*) FILTER (received_at >= minute_start AND received_at < minute_end) AS received,
       count(*) FILTER (waits) AS backlog,
       max(epoch_us(minute_end) - epoch_us(sent_at)) FILTER (waits) / 1e6 AS oldest_wait_seconds
FROM judged
GROUP BY ALL
