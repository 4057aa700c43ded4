SELECT if(grouping(event_date) = 1, 'run', 'day') AS level, run_id, event_date,
       count(*) AS batches,
       sum(row_count)::BIGINT AS rows_written,
       sum(seconds) AS seconds,
       sum(row_count) / nullif(sum(seconds), 0) AS rows_per_s
FROM (SELECT DISTINCT * FROM write_log)
GROUP BY run_id, ROLLUP (event_date)
