SELECT *
FROM {{feed_trades}}
QUALIFY row_number() OVER (
    PARTITION BY event_date, exchange, symbol, id
    ORDER BY local_ts_ns DESC, topic DESC, partition_no DESC, msg_offset DESC
) = 1
