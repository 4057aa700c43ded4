SELECT symbol, trade_date, count(*) AS cnt, sum(quantity) AS qty, avg(price) AS avg_price,
       if(qty > 0, sum(price * quantity) / qty, NULL) AS vwap,
       max(event_date) AS last_event_date
FROM {{dated_trades}}
GROUP BY symbol, trade_date
