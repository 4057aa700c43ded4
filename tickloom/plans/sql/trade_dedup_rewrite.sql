SELECT * REPLACE (make_timestamp(epoch_us(etl_time)) AS etl_time)
FROM (SELECT DISTINCT * FROM trades) AS versions
QUALIFY exchange IS NULL OR symbol IS NULL OR id IS NULL OR row_number() OVER (
    PARTITION BY event_date, exchange, symbol, id
    ORDER BY local_ts_ns DESC NULLS LAST, exchange_ts_ns DESC NULLS LAST, price DESC NULLS LAST,
             quantity DESC NULLS LAST, side DESC NULLS LAST, versions.etl_time DESC NULLS LAST
) = 1
