WITH parts AS (
    SELECT event_date, cnt AS generated_rows, 0 AS loaded_rows, 0 AS quantity, batches, 0 AS loads
    FROM {{daily_trade_generation}}
    UNION ALL
    SELECT event_date, 0, loaded_rows, quantity_sum, 0, 1 FROM {{csv_backfill_load}}
)
SELECT event_date, sum(generated_rows)::BIGINT AS generated_rows,
       sum(loaded_rows)::BIGINT AS loaded_rows, sum(quantity) AS loaded_quantity,
       sum(batches)::BIGINT AS batches, sum(loads)::BIGINT AS loads,
       sum(generated_rows + parts.loaded_rows)::BIGINT AS reported_rows
FROM parts
GROUP BY event_date
