WITH books AS (
    SELECT DISTINCT topic, partition_no, msg_offset, doc ->> 'exchange' AS exchange,
           doc ->> 'symbol' AS symbol,
           try_cast(doc ->> 'transaction_ts' AS BIGINT) AS transaction_ts, doc
    FROM {{message_payloads}}
    WHERE (doc ->> 'type') = 'depth'
      AND json_type(doc, 'exchange') = 'VARCHAR' AND json_type(doc, 'symbol') = 'VARCHAR'
      AND json_type(doc, 'transaction_ts') IN ('BIGINT', 'UBIGINT') AND transaction_ts IS NOT NULL
      AND json_type(doc, 'bids') = 'ARRAY' AND json_type(doc, 'asks') = 'ARRAY'
), entries AS (
    SELECT topic, partition_no, msg_offset, side, unnest((doc -> side)::JSON[]) AS entry
    FROM books, (VALUES ('bids'), ('asks')) AS sides(side)
), levels AS (
    SELECT *, try_cast(entry ->> 0 AS DOUBLE) AS price, try_cast(entry ->> 1 AS DOUBLE) AS quantity
    FROM entries
    WHERE json_array_length(entry) = 2
      AND json_type(entry -> 0) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND json_type(entry -> 1) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND price > 0 AND quantity > 0 AND isfinite(price) AND isfinite(quantity)
), fills AS (
    SELECT *, price * quantity AS value,
           least(value, greatest(0, 500 - coalesce(sum(value) OVER better, 0))) AS taken
    FROM levels
    WINDOW better AS (PARTITION BY topic, partition_no, msg_offset, side
                      ORDER BY if(side = 'asks', price, -price)
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT topic, partition_no, msg_offset, exchange, symbol, transaction_ts,
       max(price) FILTER (side = 'bids') AS best_bid, min(price) FILTER (side = 'asks') AS best_ask,
       coalesce(sum(value) FILTER (side = 'bids'), 0) AS bid_value,
       coalesce(sum(value) FILTER (side = 'asks'), 0) AS ask_value,
       sum(taken) FILTER (side = 'asks') / sum(taken / price) FILTER (side = 'asks') AS buy_price,
       sum(taken) FILTER (side = 'bids') / sum(taken / price) FILTER (side = 'bids') AS sell_price
FROM books LEFT JOIN fills USING (topic, partition_no, msg_offset)
GROUP BY ALL
