WITH pieces AS MATERIALIZED (
    SELECT row_number() OVER () AS piece, lang, regexp_extract_all(text, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
        )) AS text
        FROM documents
    )
), places AS (
    SELECT lang, word, word || ' ' || lead(word) OVER along AS pair,
           word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS triple
    FROM (SELECT piece, lang, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM pieces)
    WINDOW along AS (PARTITION BY piece ORDER BY place)
), counts AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (SELECT lang, unnest([word, pair, triple]) AS phrase FROM places)
    WHERE phrase IS NOT NULL
    GROUP BY lang, phrase
    HAVING f >= 10
), cuts AS MATERIALIZED (
    SELECT whole.lang, whole.phrase, k, whole.f AS a, opening.phrase AS first_part, opening.f AS l,
           closing.phrase AS rest, closing.f AS r, (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) whole
    JOIN counts opening ON opening.lang = whole.lang AND opening.words = whole.words[:k]
    JOIN counts closing ON closing.lang = whole.lang AND closing.words = whole.words[k + 1:]
), absorbed AS (
    SELECT lang, first_part AS phrase FROM cuts WHERE 100 * a >= 50 * l
    UNION
    SELECT lang, rest FROM cuts WHERE 100 * a >= 50 * r
), weakest AS (
    SELECT * FROM cuts ANTI JOIN absorbed USING (lang, phrase)
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
