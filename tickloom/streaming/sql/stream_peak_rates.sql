WITH windows AS (
    SELECT topic, window_start, count(*) AS messages, sum(size)::BIGINT AS bytes
    FROM (
        SELECT topic, size, interval_start - to_seconds(unnest(range(0, 60, 5))) AS window_start
        FROM {{sized_messages}}
    )
    GROUP BY topic, window_start
)
SELECT topic,
       row_number() OVER (
           PARTITION BY topic ORDER BY bytes DESC, messages DESC, window_start
       )::INTEGER AS peak_rank,
       window_start, messages, bytes, messages / 60 AS msg_per_s, bytes / 1048576 / 60 AS mb_per_s
FROM windows
QUALIFY peak_rank <= 10
