SELECT symbol, event_date, cnt FROM {{daily_totals}}
