WITH runs AS (
    SELECT concurrency, count(*) AS runs,
           if(sum(wall_seconds) > 0, sum(total_gb) / sum(wall_seconds), 0) AS gb_per_s
    FROM {{load_run_summary}}
    GROUP BY concurrency
),
levels AS (
    SELECT concurrency, count(*) AS attempts, count(*) FILTER (NOT ok) / count(*) AS failure_rate,
           quantile_cont(seconds, 0.95) AS p95_seconds
    FROM {{load_attempts}}
    GROUP BY concurrency
)
SELECT concurrency, runs, attempts, failure_rate, p95_seconds, gb_per_s,
       gb_per_s / nullif((SELECT arg_min(gb_per_s, concurrency) FROM runs), 0) AS speedup
FROM runs
JOIN levels USING (concurrency)
