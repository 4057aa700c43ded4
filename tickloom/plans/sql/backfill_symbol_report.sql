WITH loads AS (
    SELECT file_id, start_date + unnest(range(days))::INTEGER AS event_date FROM trade_files
)
SELECT symbol, count(*) AS cnt, count(DISTINCT event_date) AS active_days,
       count(DISTINCT id) AS distinct_ids,
       sum(quantity) AS qty,
       if(qty > 0, sum(price * quantity) / qty, NULL) AS vwap
FROM {{csv_trade_scan}} AS typed
JOIN loads USING (file_id)
GROUP BY symbol
