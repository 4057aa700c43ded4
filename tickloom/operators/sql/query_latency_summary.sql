SELECT table_name, query_no,
       last(query_name ORDER BY started_at, run_id, repeat_no) AS query_name,
       count(*) AS runs,
       count(error) AS failed,
       min(seconds) AS min_seconds,
       avg(seconds) AS avg_seconds,
       quantile_cont(seconds, 0.5) AS p50_seconds,
       quantile_cont(seconds, 0.95) AS p95_seconds,
       quantile_cont(seconds, 0.99) AS p99_seconds,
       max(seconds) AS max_seconds
FROM (SELECT DISTINCT * FROM query_runs)
GROUP BY table_name, query_no
