SELECT table_name, date_trunc('hour', make_timestamp(end_us)) AS hour_start,
       count(*) FILTER (ok) AS succeeded,
       count(*) FILTER (NOT ok) AS failed,
       coalesce(sum(file_bytes) FILTER (ok), 0) / 1e9 AS loaded_gb,
       avg(seconds) AS avg_seconds,
       max(seconds) AS max_seconds
FROM {{load_attempts}} AS attempts
LEFT JOIN load_runs USING (run_id)
GROUP BY table_name, hour_start
