WITH checked AS (
    SELECT event_date,
           id IS NULL OR coalesce(symbol, '') = '' OR coalesce(exchange, '') = '' AS no_key,
           exchange_ts_ns IS NULL OR local_ts_ns IS NULL AS no_time,
           coalesce(price, 0) <= 0 AS no_price,
           coalesce(quantity, 0) <= 0 AS no_quantity,
           coalesce(side, '') NOT IN ('buy', 'sell') AS no_side,
           trade_date <> event_date AS other_day,
           coalesce(local_ts_ns < exchange_ts_ns, false) AS skewed,
           row_number() OVER (
               PARTITION BY symbol, id, exchange, exchange_ts_ns, local_ts_ns, price, quantity,
                            side, event_date, etl_time
           ) AS copy_no
    FROM {{dated_trades}}
)
SELECT event_date, count(*) AS cnt,
       count(*) FILTER (no_key) AS missing_key,
       count(*) FILTER (no_time) AS missing_time,
       count(*) FILTER (no_price) AS bad_price,
       count(*) FILTER (no_quantity) AS bad_quantity,
       count(*) FILTER (no_side) AS bad_side,
       count(*) FILTER (other_day) AS wrong_day,
       count(*) FILTER (skewed) AS clock_skew,
       count(*) FILTER (
           NOT (no_key OR no_time OR no_price OR no_quantity OR no_side OR other_day OR skewed)
       ) AS clean_rows,
       count(*) FILTER (copy_no > 1) AS repeated_rows
FROM checked
GROUP BY event_date
