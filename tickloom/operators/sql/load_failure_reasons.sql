WITH split AS (
    SELECT *, if(json_type(doc, 'Message') = 'VARCHAR', doc ->> 'Message', NULL) AS message,
           regexp_split_to_array(regexp_replace(message, '[0-9]+', '#', 'g'),
                                 '[ \t]*[;\r\n][; \t\r\n]*') AS clauses
    FROM {{load_attempts}}
    WHERE NOT ok
)
SELECT CASE
           WHEN http_status IS NULL THEN 'no_answer'
           WHEN http_status <> 200 THEN 'http_error'
           WHEN doc IS NULL THEN 'unreadable_answer'
           ELSE 'refused'
       END AS cause,
       http_status,
       array_to_string(
           list_filter(clauses, lambda c, i: c <> '' AND list_position(clauses, c) = i), '; '
       ) AS pattern,
       count(*) AS failures, count(DISTINCT run_id) AS runs, sum(seconds) AS lost_seconds,
       make_timestamp(min(start_us)) AS first_at,
       make_timestamp(max(start_us)) AS last_at
FROM split
GROUP BY cause, http_status, pattern
