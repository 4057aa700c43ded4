WITH dated AS {{dated_trades}},
earlier AS (
    SELECT event_date, count(*) AS cnt, count(*) FILTER (trade_date <> event_date) AS moved
    FROM dated
    GROUP BY event_date
),
later AS (
    SELECT trade_date AS day, count(*) AS cnt, count(*) FILTER (trade_date <> event_date) AS moved,
           sum(quantity) AS qty
    FROM dated
    GROUP BY trade_date
)
SELECT coalesce(event_date, day) AS event_date,
       coalesce(earlier.cnt, 0) AS rows_before,
       coalesce(later.moved, 0) AS moved_in,
       coalesce(earlier.moved, 0) AS moved_out,
       coalesce(later.cnt, 0) AS rows_after,
       coalesce(later.qty, 0) AS qty_after
FROM earlier
FULL JOIN later ON event_date = day
