WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')), '[^ \x09]+') AS words
    FROM documents
), sizes AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), counts AS (
    SELECT lang, array_to_string(words[place:place + size - 1], ' ') AS phrase, size, count(*) AS f
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM pieces), range(1, 6) AS t(size)
    WHERE place + size - 1 <= len(words)
    GROUP BY ALL
    HAVING f >= 100
), cuts AS (
    SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS cut
    FROM counts AS own
    WHERE NOT EXISTS (
        FROM counts AS longer
        WHERE longer.lang = own.lang AND longer.f = own.f AND longer.size > own.size
          AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
    )
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, head.f AS l, tail.f AS r, n,
           (1000::HUGEINT * a * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts
    JOIN sizes USING (lang)
    JOIN counts AS head
      ON head.lang = cuts.lang AND head.phrase = array_to_string(words[:cut], ' ')
    JOIN counts AS tail
      ON tail.lang = cuts.lang AND tail.phrase = array_to_string(words[cut + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score,
       (SELECT count(*) FROM counts WHERE lang = scored.lang
        AND regexp_extract(phrase, ' (.*)', 1) = scored.phrase) AS n_left,
       (SELECT count(*) FROM counts WHERE lang = scored.lang
        AND regexp_extract(phrase, '(.*) ', 1) = scored.phrase) AS n_right
FROM scored
QUALIFY rank <= 2000
