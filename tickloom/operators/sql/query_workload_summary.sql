SELECT run_id, count(*) AS total, count(*) - count(error) AS succeeded, count(error) AS failed,
       (max(epoch_us(started_at) + round(seconds * 1e6)::BIGINT) - min(epoch_us(started_at))) / 1e6
           AS wall_seconds,
       sum(seconds) AS sum_seconds,
       avg(seconds) AS avg_seconds,
       total / nullif(wall_seconds, 0) AS queries_per_s
FROM (SELECT DISTINCT * FROM query_runs)
GROUP BY run_id
