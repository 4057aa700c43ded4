WITH planned AS (
    SELECT table_name, event_date, count(*) AS planned_runs
    FROM (SELECT table_name, start_date + unnest(range(days))::INTEGER AS event_date FROM load_runs)
    GROUP BY table_name, event_date
),
tried AS (
    SELECT table_name, event_date, ok FROM {{load_attempts}} AS log JOIN load_runs USING (run_id)
)
SELECT table_name, event_date, planned_runs, count(ok) AS attempts,
       count(*) FILTER (ok) AS successes,
       CASE
           WHEN attempts = 0 THEN 'missing'
           WHEN successes = 0 THEN 'failed'
           WHEN successes = 1 THEN 'loaded'
           ELSE 'duplicated'
       END AS status
FROM planned
LEFT JOIN tried USING (table_name, event_date)
GROUP BY table_name, event_date, planned_runs
