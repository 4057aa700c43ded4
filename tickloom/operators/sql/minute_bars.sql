SELECT symbol,
       date_trunc('minute', make_timestamp(
           exchange_ts_ns // 1000 - if(exchange_ts_ns % 1000 < 0, 1, 0)
       )) AS bar_start,
       first(price ORDER BY exchange_ts_ns, id NULLS FIRST, price) AS open_price,
       max(price) AS high_price,
       min(price) AS low_price,
       last(price ORDER BY exchange_ts_ns, id NULLS FIRST, price) AS close_price,
       count(*) AS cnt,
       sum(quantity) AS qty,
       sum(price * quantity) / sum(quantity) AS vwap
FROM {{priced_trades}}
WHERE exchange_ts_ns IS NOT NULL
GROUP BY symbol, bar_start
