"""DuckDB reference queries for four of the plans, run over views of the tables. They favour clarity over speed."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE
split AS (SELECT doc_id, {_WORDS_SQL.format(text=_LOWER_CASE_SQL)} AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT
    doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reached
GROUP BY doc_id
"""

REPEATED_SPAN_REPORT_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL.format(text="text")} AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
counted AS (SELECT *, place + 34 <= n AND count(*) OVER (PARTITION BY run) > 1 AS repeated FROM windows),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

EXACT_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT query.vec_id AS query_id, candidate.vec_id, list_dot_product(query.steps, candidate.steps)::BIGINT AS score
    FROM vectors query JOIN vectors candidate ON query.vec_id != candidate.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

DIVERGENCE_REPORT_SQL = rf"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, text FROM documents
),
used AS (
    SELECT doc, lang, source, unnest(regexp_extract_all({_LOWER_CASE_SQL}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
),
vocabulary AS (SELECT lang, term FROM used GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
sources AS (SELECT DISTINCT lang, source FROM docs),
counted AS (
    SELECT lang, source, term, count(doc)::HUGEINT AS n
    FROM sources JOIN vocabulary USING (lang) LEFT JOIN used USING (lang, source, term)
    GROUP BY ALL
),
rates AS (SELECT *, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p FROM counted),
usual AS (
    SELECT lang, term, 1 + 1000000000 * (sum(n) + 1) // sum(sum(n) + 1) OVER (PARTITION BY lang) AS q
    FROM counted
    GROUP BY lang, term
),
departures AS (
    SELECT lang, a.source, 'pair' AS part, b.source AS item, 0 AS value FROM sources a JOIN sources b USING (lang)
    UNION ALL
    SELECT lang, a.source, 'pair', b.source, (a.p - b.p) * (a.p - b.p) // b.p
    FROM rates a JOIN rates b USING (lang, term)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q
    FROM rates JOIN usual USING (lang, term)
    WHERE n > 0 AND p > q
),
items AS (
    SELECT lang, source, part, item, sum(value)::BIGINT AS value
    FROM departures
    WHERE part = 'term' OR item != source
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 200
"""
