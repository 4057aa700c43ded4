SELECT * EXCLUDE (doc), CASE
    WHEN doc IS NULL THEN NULL
    WHEN coalesce(json_type(doc, 'transaction_ts'), 'NULL') = 'NULL' THEN 0
    WHEN json_type(doc, 'transaction_ts') = 'DOUBLE'
        THEN try_cast(trunc((doc ->> 'transaction_ts')::DOUBLE) AS BIGINT)
    WHEN regexp_full_match(doc ->> 'transaction_ts', '-?[0-9]+')
        THEN try_cast(doc ->> 'transaction_ts' AS BIGINT)
END AS transaction_ts
FROM {{message_payloads}}
