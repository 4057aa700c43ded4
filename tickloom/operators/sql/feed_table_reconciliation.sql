WITH feed AS {{latest_feed_trades}},
covered AS (
    SELECT *
    FROM trades
    WHERE exchange IS NOT NULL AND symbol IS NOT NULL AND id IS NOT NULL
      AND exchange_ts_ns >= (SELECT min(exchange_ts_ns) FROM feed)
      AND exchange_ts_ns <= (SELECT max(exchange_ts_ns) FROM feed)
),
keys AS (
    SELECT exchange, symbol, count(feed.topic) > 0 AS in_feed,
           count(covered.exchange_ts_ns) > 0 AS in_table,
           count(*) FILTER (feed.price = covered.price AND feed.quantity = covered.quantity
                            AND feed.side = covered.side) > 0 AS agrees
    FROM feed
    FULL JOIN covered USING (event_date, exchange, symbol, id)
    GROUP BY event_date, exchange, symbol, id
)
SELECT exchange, symbol,
       count(*) FILTER (agrees) AS agreeing,
       count(*) FILTER (in_feed AND in_table AND NOT agrees) AS differing,
       count(*) FILTER (NOT in_table) AS feed_only,
       count(*) FILTER (NOT in_feed) AS table_only
FROM keys
GROUP BY exchange, symbol
