-- Whole days are counted in integers: a cast to TIMESTAMP rounds the day's last nanoseconds up.
SELECT * EXCLUDE (day_no), coalesce(DATE '1970-01-01' + day_no::INTEGER, event_date) AS trade_date
FROM (
    SELECT *, exchange_ts_ns // 86400000000000 - if(exchange_ts_ns % 86400000000000 < 0, 1, 0)
                  AS day_no
    FROM trades
)
