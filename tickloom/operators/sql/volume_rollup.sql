SELECT 'symbol_day' AS level, event_date, symbol, qty FROM {{daily_totals}}
UNION ALL
SELECT 'day', event_date, NULL, sum(quantity) FROM trades GROUP BY event_date
UNION ALL
SELECT 'total', NULL, NULL, sum(quantity) FROM trades HAVING count(*) > 0
