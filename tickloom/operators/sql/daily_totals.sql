SELECT symbol, event_date, count(*) AS cnt, sum(quantity) AS qty, avg(price) AS avg_price,
       sum(price * quantity) AS notional
FROM trades
GROUP BY symbol, event_date
