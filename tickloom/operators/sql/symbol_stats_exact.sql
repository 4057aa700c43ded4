SELECT trades.symbol, count(*) AS cnt, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT (event_date, exchange, id)) FILTER (exchange IS NOT NULL AND id IS NOT NULL)
           AS distinct_trades,
       any_value(q99) AS q99
FROM trades
LEFT JOIN {{size_tails}} AS tails ON trades.symbol IS NOT DISTINCT FROM tails.symbol
GROUP BY trades.symbol
