WITH medians AS (
    SELECT table_name, query_no, run_id, count(*) AS executions,
           make_timestamp(min(epoch_us(started_at))) AS first_started_at,
           median(seconds) AS p50_seconds
    FROM (SELECT DISTINCT * FROM query_runs WHERE error IS NULL)
    GROUP BY table_name, query_no, run_id
)
SELECT *, lag(run_id) OVER runs AS previous_run_id,
       lag(p50_seconds) OVER runs AS previous_p50_seconds,
       p50_seconds / nullif(previous_p50_seconds, 0) AS ratio
FROM medians
WINDOW runs AS (PARTITION BY table_name, query_no ORDER BY first_started_at, run_id)
