WITH all_time AS (
    SELECT symbol, sum(price * quantity) / nullif(sum(quantity), 0) AS vwap_all
    FROM trades
    GROUP BY symbol
)
SELECT symbol, event_date, avg_price, vwap_all, avg_price - vwap_all AS dev
FROM {{daily_totals}} AS days
JOIN all_time USING (symbol)
ORDER BY abs(dev) DESC NULLS LAST, symbol, event_date
LIMIT 100
