SELECT symbol, event_date, exchange, id, price, quantity, q99
FROM trades
JOIN {{size_tails}} AS tails USING (symbol)
WHERE quantity > q99
