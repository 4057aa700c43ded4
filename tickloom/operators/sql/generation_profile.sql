SELECT symbol, count(*) AS cnt,
       cnt / sum(cnt) OVER () AS weight,
       sum(cnt) OVER (ORDER BY cnt DESC, symbol) / sum(cnt) OVER () AS cumulative_weight,
       quantile_cont(price, 0.01) AS price_low,
       quantile_cont(price, 0.99) AS price_high,
       quantile_cont(quantity, 0.99) AS quantity_high,
       count(*) FILTER (side = 'buy') / nullif(count(*) FILTER (side IN ('buy', 'sell')), 0)
           AS buy_share
FROM {{priced_trades}}
GROUP BY symbol
