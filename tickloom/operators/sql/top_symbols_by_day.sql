WITH ranked AS (
    SELECT event_date, symbol, sum(price * quantity) AS notional,
           notional / sum(notional) OVER (PARTITION BY event_date) AS day_share,
           row_number() OVER (PARTITION BY event_date ORDER BY notional DESC, symbol) AS place
    FROM {{priced_trades}}
    GROUP BY event_date, symbol
)
SELECT event_date, place::INTEGER AS day_rank, symbol, notional, day_share,
       sum(day_share) OVER (PARTITION BY event_date ORDER BY place) AS cumulative_share
FROM ranked
WHERE place <= 10
