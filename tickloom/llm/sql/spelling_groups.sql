-- Reads a table "occurrences" with a row for each use of a word.
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
), shortened AS (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM words)
), pairs AS (
    SELECT a.word, b.word AS near
    FROM shortened AS a JOIN shortened AS b USING (place, rest)
    WHERE a.word <> b.word
    UNION ALL SELECT word, rest FROM shortened
    UNION ALL SELECT rest, word FROM shortened
), neighbours AS (
    SELECT pair.word, count(*) AS n_near, max(n) AS best_n,
           first(near ORDER BY n DESC, near) AS best
    FROM (SELECT DISTINCT * FROM pairs) AS pair JOIN words ON near = words.word
    GROUP BY pair.word
), formed AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           if(best_n >= 2 * n, best, NULL) AS form, if(best_n >= 2 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN neighbours USING (word)
), roots AS (
    SELECT word, word AS root FROM formed WHERE form IS NULL
    UNION ALL SELECT formed.word, root FROM formed JOIN roots ON form = roots.word
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN roots USING (word)
