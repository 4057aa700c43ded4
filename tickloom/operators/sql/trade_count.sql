SELECT count(*) AS cnt FROM trades
