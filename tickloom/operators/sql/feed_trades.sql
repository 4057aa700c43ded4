WITH typed AS (
    SELECT DISTINCT topic, partition_no, msg_offset,
           doc ->> 'symbol' AS symbol,
           try_cast(doc ->> 'id' AS BIGINT) AS id,
           doc ->> 'exchange' AS exchange,
           try_cast(doc ->> 'transaction_ts' AS BIGINT) AS exchange_ts_ns,
           epoch_us(record_ts) * 1000 AS local_ts_ns,
           try_cast(doc ->> 'price' AS DOUBLE) AS price,
           try_cast(doc ->> 'quantity' AS DOUBLE) AS quantity,
           doc ->> 'side' AS side
    FROM {{message_payloads}}
    WHERE (doc ->> 'type') = 'trade'
      AND json_type(doc, 'exchange') = 'VARCHAR'
      AND json_type(doc, 'symbol') = 'VARCHAR'
      AND json_type(doc, 'side') = 'VARCHAR'
      AND json_type(doc, 'id') IN ('BIGINT', 'UBIGINT')
      AND json_type(doc, 'transaction_ts') IN ('BIGINT', 'UBIGINT')
      AND json_type(doc, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND json_type(doc, 'quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
SELECT *, make_timestamp(exchange_ts_ns // 1000)::DATE AS event_date
FROM typed
WHERE id IS NOT NULL AND exchange_ts_ns IS NOT NULL
