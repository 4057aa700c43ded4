WITH ordered AS (
    SELECT label, file_id, event_date, submitted_at, loaded_rows AS file_rows,
           coalesce(rejected_rows = 0, false) AS sound,
           count(*) FILTER (rejected_rows = 0) OVER (
               PARTITION BY label ORDER BY submitted_at, file_id, event_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS sound_before
    FROM (SELECT DISTINCT * FROM load_requests) AS requests
    LEFT JOIN {{file_figures}} AS files USING (file_id)
)
SELECT label, file_id, event_date, make_timestamp(epoch_us(submitted_at)) AS submitted_at,
       CASE WHEN sound_before > 0 THEN 'duplicate' WHEN sound THEN 'loaded' ELSE 'failed' END
           AS status,
       if(status = 'loaded', file_rows, 0) AS loaded_rows
FROM ordered
