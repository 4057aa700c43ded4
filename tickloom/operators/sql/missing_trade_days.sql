WITH days AS {{daily_totals}},
calendar AS (
    SELECT symbol,
           unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS day
    FROM days
    WHERE symbol IS NOT NULL
    GROUP BY symbol
)
SELECT calendar.symbol, day AS event_date, days.event_date AS last_traded,
       day NOT IN (SELECT event_date FROM days) AS table_wide
FROM calendar
ASOF JOIN days ON calendar.symbol = days.symbol AND calendar.day >= days.event_date
WHERE days.event_date < day
