SELECT count(*) AS messages, coalesce(sum(size), 0)::BIGINT AS bytes,
       coalesce(avg(size), 0) AS avg_size,
       (max(sent_us) - min(sent_us)) / 1e6 AS elapsed_seconds,
       count(*) / nullif(elapsed_seconds, 0) AS msg_per_s,
       bytes / 1048576 / nullif(elapsed_seconds, 0) AS mb_per_s
FROM {{sized_messages}}
