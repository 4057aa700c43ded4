SELECT run_id, event_date, batch_idx, row_count, planned_rows,
       (sum(row_count) OVER so_far)::BIGINT AS rows_written,
       sum(seconds) OVER so_far AS seconds_so_far,
       if(planned_rows > 0, rows_written / planned_rows, NULL) AS share_done
FROM (SELECT DISTINCT * FROM write_log)
WINDOW so_far AS (PARTITION BY run_id, event_date ORDER BY batch_idx)
