SELECT symbol, sum(price * quantity) / sum(quantity) AS vwap, sum(quantity) AS qty
FROM trades
GROUP BY symbol
HAVING sum(quantity) > 0
