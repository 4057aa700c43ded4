WITH spans AS (SELECT * FROM {{load_attempts}} WHERE end_us > start_us),
counted AS (
    SELECT make_timestamp(own.start_us) AS started_at, count(*) AS in_flight
    FROM spans AS own
    JOIN spans AS other ON other.start_us <= own.start_us AND own.start_us < other.end_us
    GROUP BY own.run_id, own.label, own.start_us
)
SELECT date_trunc('hour', started_at) AS hour_start, count(*) AS attempts,
       max(in_flight) AS peak_in_flight,
       first(started_at ORDER BY in_flight DESC, started_at) AS peak_at
FROM counted
GROUP BY hour_start
