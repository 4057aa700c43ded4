SELECT exchange, event_date, count(*) AS cnt, count(*) FILTER (ms < 0) AS negative,
       min(ms) AS min_ms,
       quantile_cont(ms, 0.5) AS p50_ms,
       quantile_cont(ms, 0.95) AS p95_ms,
       quantile_cont(ms, 0.99) AS p99_ms,
       max(ms) AS max_ms
FROM (SELECT *, (local_ts_ns::HUGEINT - exchange_ts_ns) / 1e6 AS ms FROM trades)
WHERE ms IS NOT NULL
GROUP BY exchange, event_date
