WITH lags AS (
    SELECT DISTINCT topic, partition_no, msg_offset,
           date_trunc('minute', make_timestamp(epoch_us(record_ts))) AS minute_start,
           if(json_type(doc, 'transaction_ts') = 'UBIGINT',
              nullif(try_cast(doc ->> 'transaction_ts' AS BIGINT), 0), NULL) AS venue_ns,
           (epoch_us(record_ts) * 1000 - venue_ns) / 1e6 AS lag_ms
    FROM {{message_payloads}}
)
SELECT topic, minute_start, count(*) AS messages, count(lag_ms) AS timed,
       min(lag_ms) AS min_lag_ms, avg(lag_ms) AS avg_lag_ms, max(lag_ms) AS max_lag_ms,
       count(*) FILTER (lag_ms > 1000) AS slow
FROM lags
GROUP BY topic, minute_start
