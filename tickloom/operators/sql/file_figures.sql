WITH lines AS (
    SELECT file_id, count(*) FILTER (verdict = 'good') AS good,
           count(*) FILTER (verdict NOT IN ('good', 'header')) AS bad,
           sum(strlen(line) + 1) AS bytes
    FROM {{checked_lines}}
    GROUP BY file_id
),
quantities AS (SELECT file_id, sum(quantity) AS qty FROM {{csv_trade_scan}} GROUP BY file_id)
SELECT file_id, start_date, days,
       coalesce(good, 0) AS loaded_rows,
       coalesce(qty, 0) AS quantity_sum,
       coalesce(bad, 0) AS rejected_rows,
       coalesce(bytes, 0)::BIGINT AS load_bytes
FROM trade_files
LEFT JOIN lines USING (file_id)
LEFT JOIN quantities USING (file_id)
