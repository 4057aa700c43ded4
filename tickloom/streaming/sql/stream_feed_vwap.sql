SELECT symbol, date_trunc('minute', make_timestamp(exchange_ts_ns // 1000)) AS minute_start,
       count(*) AS cnt,
       sum(quantity) AS qty,
       if(qty > 0, sum(price * quantity) / qty, NULL) AS vwap,
       coalesce(sum(quantity) FILTER (side = 'buy'), 0) AS buy_qty,
       coalesce(sum(quantity) FILTER (side = 'sell'), 0) AS sell_qty
FROM {{latest_feed_trades}}
GROUP BY symbol, minute_start
