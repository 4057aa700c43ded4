SELECT symbol, event_date, exchange_ts_ns,
       sum(quantity) OVER so_far AS cum_qty,
       sum(if(side = 'buy', quantity, 0)) OVER so_far AS cum_buy_qty,
       sum(if(side = 'sell', quantity, 0)) OVER so_far AS cum_sell_qty,
       sum(price * quantity) OVER so_far / sum(quantity) OVER so_far AS running_vwap
FROM {{priced_trades}}
WHERE exchange_ts_ns IS NOT NULL
WINDOW so_far AS (PARTITION BY symbol, event_date ORDER BY exchange_ts_ns)
QUALIFY row_number() OVER (PARTITION BY symbol, event_date, exchange_ts_ns) = 1
