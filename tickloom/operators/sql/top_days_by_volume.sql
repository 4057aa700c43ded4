SELECT symbol, event_date, qty
FROM {{daily_totals}}
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY round(qty, 6) DESC NULLS LAST, event_date
) <= 5
