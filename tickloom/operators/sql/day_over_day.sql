WITH days AS {{daily_totals}}
SELECT today.symbol, today.event_date, today.qty, today.avg_price,
       today.qty - yesterday.qty AS qty_dod_abs,
       if(yesterday.qty > 0, qty_dod_abs / yesterday.qty, NULL) AS qty_dod_pct,
       today.avg_price - yesterday.avg_price AS price_dod_abs
FROM days AS today
LEFT JOIN days AS yesterday
    ON yesterday.symbol = today.symbol AND yesterday.event_date + 1 = today.event_date
