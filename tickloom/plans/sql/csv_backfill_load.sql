SELECT file_id, event_date, loaded_rows, quantity_sum, rejected_rows, load_bytes,
       concat_ws('_', 'backfill', file_id, event_date) AS label
FROM (SELECT *, start_date + unnest(range(days))::INTEGER AS event_date FROM {{file_figures}})
