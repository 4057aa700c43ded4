SELECT * FROM trades WHERE symbol IS NOT NULL AND price > 0 AND quantity > 0
