SELECT symbol, event_date,
       sum(if(side = 'buy', quantity, 0)) AS buy_qty,
       sum(if(side = 'sell', quantity, 0)) AS sell_qty,
       if(sell_qty > 0, buy_qty / sell_qty, NULL) AS qty_ratio,
       avg(price) FILTER (side = 'buy') - avg(price) FILTER (side = 'sell') AS avg_price_spread,
       sum(sum(quantity)) OVER (PARTITION BY symbol) AS total_qty
FROM trades
WHERE symbol IS NOT NULL
GROUP BY symbol, event_date
