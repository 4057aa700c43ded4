SELECT symbol, count(*) AS cnt FROM trades GROUP BY symbol
