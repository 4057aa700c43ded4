SELECT topic, count(*) AS messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS bytes,
       bytes / count(*) AS avg_size,
       (max(epoch_us(record_ts)) - min(epoch_us(record_ts))) / 1e6 AS elapsed_seconds,
       count(*) / nullif(elapsed_seconds, 0) AS msg_per_s,
       bytes / 1048576 / nullif(elapsed_seconds, 0) AS mb_per_s,
       count(transaction_ts) AS parsed,
       coalesce(last(transaction_ts ORDER BY record_ts, partition_no, msg_offset)
                FILTER (transaction_ts IS NOT NULL), 0) AS last_transaction_ts
FROM {{message_times}}
GROUP BY topic
