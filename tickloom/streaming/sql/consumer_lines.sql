WITH timed AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, make_timestamp(epoch_us(arrived_at))) AS interval_start
    FROM deliveries
), firsts AS (
    SELECT topic, partition_no, msg_offset::HUGEINT AS place, min(interval_start) AS seen
    FROM timed
    GROUP BY ALL
), heads AS (
    -- A message heads a run of offsets from when it is seen until the one before it is.
    SELECT own.topic, own.seen, below.seen AS below_seen,
           row_number() OVER (PARTITION BY own.topic, own.partition_no ORDER BY own.seen) AS nth
    FROM firsts AS own
    LEFT JOIN firsts AS below ON below.topic = own.topic
     AND below.partition_no = own.partition_no AND below.place = own.place - 1
), changes(topic, interval_start, received, bytes, new_messages, gaps) AS (
    SELECT topic, unnest(generate_series(min(interval_start), max(interval_start),
                                         INTERVAL 5 SECOND)), 0, 0, 0, 0
    FROM timed GROUP BY topic
    UNION ALL SELECT topic, interval_start, 1, coalesce(octet_length(msg_value), 0), 0, 0 FROM timed
    UNION ALL SELECT topic, seen, 0, 0, 1, (nth > 1)::INT FROM heads
    UNION ALL SELECT topic, greatest(seen, below_seen), 0, 0, 0, -1 FROM heads
    WHERE below_seen IS NOT NULL
)
SELECT topic, interval_start, sum(received)::BIGINT AS received, sum(bytes)::BIGINT AS bytes,
       sum(new_messages)::BIGINT AS new_messages,
       (sum(sum(received)) OVER so_far)::BIGINT AS total_received,
       sum(sum(bytes)) OVER so_far / 1048576 AS total_mb,
       (sum(sum(new_messages)) OVER so_far)::BIGINT AS total_messages,
       (sum(sum(gaps)) OVER so_far)::BIGINT AS open_gaps
FROM changes
GROUP BY topic, interval_start
WINDOW so_far AS (PARTITION BY topic ORDER BY interval_start)
