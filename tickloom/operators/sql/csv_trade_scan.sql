SELECT file_id,
       nullif(fields[list_position(names, 'exchange')], '') AS exchange,
       nullif(fields[list_position(names, 'symbol')], '') AS symbol,
       try_cast(fields[list_position(names, 'exchange_ts_ns')] AS BIGINT) AS exchange_ts_ns,
       try_cast(fields[list_position(names, 'local_ts_ns')] AS BIGINT) AS local_ts_ns,
       try_cast(fields[list_position(names, 'id')] AS BIGINT) AS id,
       nullif(fields[list_position(names, 'side')], '') AS side,
       try_cast(fields[list_position(names, 'price')] AS DOUBLE) AS price,
       try_cast(fields[list_position(names, 'quantity')] AS DOUBLE) AS quantity
FROM {{checked_lines}}
WHERE verdict = 'good'
