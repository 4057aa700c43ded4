WITH neighbours AS (
    SELECT topic, msg_key, sent_us,
           lag(sent_us) OVER (PARTITION BY topic, msg_key ORDER BY sent_us) AS previous_us
    FROM {{sized_messages}}
    WHERE msg_key IS NOT NULL
)
SELECT topic, msg_key, make_timestamp(previous_us) AS last_seen,
       make_timestamp(sent_us) AS resumed_at, (sent_us - previous_us) / 1e6 AS idle_seconds
FROM neighbours
WHERE sent_us - previous_us > 60000000
