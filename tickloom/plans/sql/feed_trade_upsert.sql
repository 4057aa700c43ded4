WITH feed AS {{latest_feed_trades}},
merged AS (
    SELECT event_date, symbol,
           coalesce(feed.price, trades.price) AS new_price,
           coalesce(feed.quantity, trades.quantity) AS new_quantity,
           trades.event_date IS NULL AS is_new,
           NOT is_new AND feed.topic IS NOT NULL AND (
               feed.price IS DISTINCT FROM trades.price
               OR feed.quantity IS DISTINCT FROM trades.quantity
               OR feed.side IS DISTINCT FROM trades.side
           ) AS is_changed
    FROM trades
    FULL JOIN feed USING (event_date, exchange, symbol, id)
)
SELECT event_date, symbol, count(*) AS cnt,
       count(*) FILTER (is_new) AS inserted,
       count(*) FILTER (is_changed) AS updated,
       sum(new_quantity) AS qty,
       sum(new_price * new_quantity) AS notional
FROM merged
GROUP BY event_date, symbol
