WITH chosen AS (
    SELECT *,
           if(json_exists(doc, 'NumberLoadedRows'), 'NumberLoadedRows', 'NumberTotalRows') AS name
    FROM {{load_attempts}}
)
SELECT run_id, label, ok,
       if(json_type(doc, name) IN ('BIGINT', 'UBIGINT'), try_cast(doc ->> name AS BIGINT), NULL)
           AS loaded_rows,
       if(json_type(doc, 'LoadBytes') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          try_cast(doc ->> 'LoadBytes' AS DOUBLE) / 1e9, NULL) AS load_gb,
       if(doc IS NULL, body, NULL) AS raw_text
FROM chosen
