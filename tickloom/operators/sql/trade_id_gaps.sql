SELECT event_date, exchange, symbol,
       lag(id) OVER (PARTITION BY event_date, exchange, symbol ORDER BY id) + 1 AS gap_start,
       id - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing_ids
FROM trades
WHERE exchange IS NOT NULL AND symbol IS NOT NULL AND id IS NOT NULL
QUALIFY gap_start <= gap_end
