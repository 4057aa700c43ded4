SELECT symbol, event_date, avg_price AS avg_p,
       avg(avg_price) OVER frame AS ma14,
       stddev_samp(avg_price) OVER frame AS sd14
FROM {{daily_totals}}
WINDOW frame AS (PARTITION BY symbol ORDER BY event_date ROWS 13 PRECEDING)
QUALIFY abs(avg_p - ma14) > 2 * sd14 AND abs(avg_p - ma14) > 1e-10 * abs(ma14)
