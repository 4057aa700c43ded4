WITH days AS {{daily_totals}},
buys AS (
    SELECT symbol, event_date, sum(quantity) AS bought
    FROM trades
    WHERE side = 'buy'
    GROUP BY symbol, event_date
)
SELECT d.symbol, d.event_date, d.cnt, d.qty, d.avg_price,
       if(d.qty > 0, d.notional / d.qty, NULL) AS vwap,
       if(d.qty > 0, coalesce(bought, 0) / d.qty, NULL) AS buy_share,
       if(prior.qty > 0, d.qty / prior.qty, NULL) AS qty_ratio,
       row_number() OVER (
           PARTITION BY d.symbol ORDER BY round(d.qty, 6) DESC NULLS LAST, d.event_date
       )::INTEGER AS volume_rank,
       avg(d.avg_price) OVER (PARTITION BY d.symbol ORDER BY d.event_date ROWS 13 PRECEDING) AS ma14
FROM days AS d
LEFT JOIN buys ON buys.symbol = d.symbol AND buys.event_date = d.event_date
LEFT JOIN days AS prior ON prior.symbol = d.symbol AND prior.event_date + 1 = d.event_date
WHERE d.symbol IS NOT NULL
