WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM documents, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS cut(piece)
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), frequent AS (
    SELECT lang, phrase, size, count(*) AS f
    FROM (
        SELECT lang, size, unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM pieces, range(1, 6) AS sizes(size)
    )
    GROUP BY ALL
    HAVING f >= 100
), cuts AS (
    SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k
    FROM frequent
    WHERE NOT EXISTS (
        FROM frequent AS longer
        WHERE longer.lang = frequent.lang AND longer.size > frequent.size AND longer.f >= frequent.f
            AND contains(' ' || longer.phrase || ' ', ' ' || frequent.phrase || ' ')
    )
), scored AS (
    SELECT
        cuts.lang, cuts.phrase, a, head.f AS l, rest.f AS r, n,
        (1000 * a::HUGEINT * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts
    JOIN totals USING (lang)
    JOIN frequent AS head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN frequent AS rest ON rest.lang = cuts.lang AND rest.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
