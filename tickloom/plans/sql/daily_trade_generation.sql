SELECT event_date, sum(row_count)::BIGINT AS cnt,
       max(first_id + row_count) AS distinct_ids,
       max(first_id + row_count) - 1 AS max_id,
       event_date + INTERVAL 12 HOUR AS etl_time,
       sum(row_count)::BIGINT AS in_day_rows,
       count(*) AS batches
FROM {{generation_batch_plan}}
GROUP BY event_date
