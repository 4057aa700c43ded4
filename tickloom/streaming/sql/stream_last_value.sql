SELECT topic, msg_key, transaction_ts AS last_transaction_ts,
       make_timestamp(epoch_us(record_ts)) AS record_ts, partition_no, msg_offset
FROM {{message_times}} AS parsed
WHERE transaction_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY topic, msg_key ORDER BY parsed.record_ts DESC, partition_no DESC, msg_offset DESC
) = 1
