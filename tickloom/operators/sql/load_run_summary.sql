SELECT run_id, concurrency, count(*) FILTER (ok) AS succeeded, count(*) FILTER (NOT ok) AS failed,
       (max(end_us) - min(start_us)) / 1e6 AS wall_seconds,
       coalesce(sum(file_bytes) FILTER (ok), 0) / 1e9 AS total_gb,
       avg(seconds) AS avg_seconds,
       quantile_cont(seconds, 0.95) AS p95_seconds,
       if(wall_seconds > 0, total_gb / wall_seconds, 0) AS gb_per_s,
       60 * gb_per_s AS gb_per_min
FROM {{load_attempts}}
GROUP BY run_id, concurrency
