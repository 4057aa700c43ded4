WITH cut AS (
    SELECT file_id, line_no, line, start_date, days, line_no <= skip_header AS is_header,
           string_split(line, sep) AS fields,
           [trim(name) FOR name IN string_split(csv_columns, ',')] AS names
    FROM trade_lines
    JOIN trade_files USING (file_id)
),
judged AS (
    SELECT *, len(fields)::INTEGER AS field_count,
           list_filter(names, lambda name, i: fields[i] <> '' AND NOT CASE
               WHEN name IN ('price', 'quantity')
                   THEN regexp_full_match(fields[i], '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                       AND coalesce(isfinite(try_cast(fields[i] AS DOUBLE)), false)
               WHEN name IN ('id', 'exchange_ts_ns', 'local_ts_ns')
                   THEN regexp_full_match(fields[i], '-?[0-9]+')
                       AND try_cast(fields[i] AS BIGINT) IS NOT NULL
               ELSE true
           END)[1] AS malformed
    FROM cut
)
SELECT *, CASE
    WHEN is_header THEN 'header'
    WHEN line = '' THEN 'blank'
    WHEN field_count < 8 THEN 'too_few_fields'
    WHEN field_count > 8 THEN 'too_many_fields'
    WHEN malformed IS NOT NULL THEN 'bad_number'
    ELSE 'good'
END AS verdict
FROM judged
