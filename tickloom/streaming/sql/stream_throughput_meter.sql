WITH sized AS {{sized_messages}},
timeline AS (
    SELECT topic, min(interval_start) AS origin,
           unnest(generate_series(min(interval_start), max(interval_start), INTERVAL 5 SECOND))
               AS interval_start
    FROM sized
    GROUP BY topic
),
counted AS (
    SELECT topic, interval_start,
           date_diff('second', origin, interval_start) + 5 AS elapsed_seconds,
           count(size) AS messages, coalesce(sum(size), 0)::BIGINT AS bytes
    FROM timeline
    LEFT JOIN sized USING (topic, interval_start)
    GROUP BY topic, interval_start, origin
)
SELECT *, messages / 5 AS msg_per_s, bytes / 1048576 / 5 AS mb_per_s,
       (sum(messages) OVER so_far)::BIGINT AS total_messages,
       sum(bytes) OVER so_far / 1048576 AS total_mb
FROM counted
WINDOW so_far AS (PARTITION BY topic ORDER BY interval_start)
