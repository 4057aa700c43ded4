WITH split AS (
    SELECT *, regexp_split_to_array(regexp_replace(error, '[0-9]+', '#', 'g'),
                                    '[ \t]*[;\r\n][; \t\r\n]*') AS clauses
    FROM (SELECT DISTINCT * FROM query_runs WHERE error IS NOT NULL)
)
SELECT query_no,
       array_to_string(
           list_filter(clauses, lambda c, i: c <> '' AND list_position(clauses, c) = i), '; '
       ) AS pattern,
       count(*) AS failures, count(DISTINCT run_id) AS runs, sum(seconds) AS lost_seconds,
       make_timestamp(min(epoch_us(started_at))) AS first_at,
       make_timestamp(max(epoch_us(started_at))) AS last_at
FROM split
GROUP BY query_no, pattern
