SELECT run_id, label, event_date, make_timestamp(end_us) AS finished_at, ok,
       count(*) OVER so_far AS done,
       count(*) FILTER (ok) OVER so_far AS succeeded,
       count(*) FILTER (NOT ok) OVER so_far AS failed,
       days AS total
FROM {{load_attempts}} AS attempts
LEFT JOIN load_runs USING (run_id)
WINDOW so_far AS (PARTITION BY run_id ORDER BY end_us, label)
