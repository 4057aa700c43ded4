SELECT *, coalesce(octet_length(msg_value), 0) AS size, epoch_us(record_ts) AS sent_us,
       time_bucket(INTERVAL 5 SECOND, make_timestamp(sent_us)) AS interval_start
FROM messages
