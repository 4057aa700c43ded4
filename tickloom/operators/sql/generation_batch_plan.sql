WITH days AS (
    SELECT *, start_date + unnest(range(days))::INTEGER AS event_date
    FROM fill_requests
    WHERE records_per_day > 0 AND batch_size > 0
),
batches AS (SELECT *, unnest(range(0, records_per_day, batch_size)) AS first_id FROM days)
SELECT request_id, event_date, first_id // batch_size AS batch_idx, first_id,
       least(batch_size, records_per_day - first_id) AS row_count,
       count(*) OVER (PARTITION BY request_id, event_date) AS batches
FROM batches
