SELECT symbol, exchange_ts_ns,
       count(*) OVER recent AS cnt,
       sum(quantity) OVER recent AS qty,
       sum(price * quantity) OVER recent / sum(quantity) OVER recent AS vwap
FROM {{priced_trades}}
WHERE exchange_ts_ns IS NOT NULL
WINDOW recent AS (PARTITION BY symbol ORDER BY exchange_ts_ns RANGE 299999999999 PRECEDING)
QUALIFY row_number() OVER (PARTITION BY symbol, exchange_ts_ns) = 1
