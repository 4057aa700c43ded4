WITH typed AS (
    SELECT record_ts, topic, partition_no, msg_offset,
           doc ->> 'exchange' AS exchange,
           doc ->> 'symbol' AS symbol,
           try_cast(doc ->> 'transaction_ts' AS BIGINT) AS quote_ts_ns,
           try_cast(doc ->> 'bid' AS DOUBLE) AS bid,
           try_cast(doc ->> 'ask' AS DOUBLE) AS ask
    FROM {{message_payloads}}
    WHERE (doc ->> 'type') = 'quote'
      AND json_type(doc, 'exchange') = 'VARCHAR'
      AND json_type(doc, 'symbol') = 'VARCHAR'
      AND json_type(doc, 'transaction_ts') IN ('BIGINT', 'UBIGINT')
      AND json_type(doc, 'bid') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND json_type(doc, 'ask') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), quotes AS (
    SELECT * FROM typed
    WHERE bid > 0 AND bid <= ask AND quote_ts_ns IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY exchange, symbol, quote_ts_ns
        ORDER BY record_ts DESC, topic DESC, partition_no DESC, msg_offset DESC
    ) = 1
)
SELECT event_date, trades.exchange, trades.symbol, id, exchange_ts_ns, side, price, quantity,
       quote_ts_ns, bid, ask,
       CASE side WHEN 'buy' THEN 1 WHEN 'sell' THEN -1 END
           * 10000 * (price - (bid + ask) / 2) / ((bid + ask) / 2) AS cost_bps
FROM trades
ASOF LEFT JOIN quotes
    ON trades.exchange = quotes.exchange AND trades.symbol = quotes.symbol
   AND exchange_ts_ns >= quote_ts_ns
