"""Brute-force reference implementations of the corpus jobs in DuckDB SQL."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Requires a preceding `links(id, other)` CTE that contains each edge in both directions.
_COMPONENTS = """
reached(id, other) AS (
    SELECT id, other FROM links
    UNION
    SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
), linked AS (
    SELECT id, least(id, min(other)) AS component_id FROM reached GROUP BY id
)"""

SUBSTRING_DEDUP = f"""
WITH split AS (
    SELECT doc_id, {_WORDS.format("text")} AS words FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words), 0, -1)) AS words_left FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY words_left DESC ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS run
    FROM numbered
), judged AS (
    SELECT *, words_left >= 13 AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (
        PARTITION BY doc_id ORDER BY words_left DESC ROWS 12 PRECEDING
    ) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY words_left DESC) FILTER (NOT removed), ''))
        AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NGRAM_JACCARD_JOIN = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {_WORDS.format(_LOWERED)} AS words FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM numbered QUALIFY place = 0 OR place + 5 <= n
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT id, other FROM shared s JOIN sizes a ON a.doc_id = id JOIN sizes b ON b.doc_id = other
    WHERE 100 * s.n >= 75 * (a.n + b.n - s.n)
), {_COMPONENTS}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(component_id, doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.id = doc_id) AS n_links
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN linked ON linked.id = doc_id
"""

_USABLE_VECTORS = """
usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
)"""
_COSINE = """list_dot_product(a.v, b.v)
        / (sqrt(list_dot_product(a.v, a.v)) * sqrt(list_dot_product(b.v, b.v)))"""

NEAREST_NEIGHBOURS = f"""
WITH {_USABLE_VECTORS}, scored AS (
    SELECT a.vec_id AS query_id, b.vec_id, {_COSINE} AS score
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE a.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""

EMBEDDING_NEAR_DEDUP = f"""
WITH RECURSIVE {_USABLE_VECTORS}, links AS (
    SELECT a.vec_id AS id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE {_COSINE} >= 0.95
), {_COMPONENTS}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.id = vec_id) AS n_links,
    coalesce(linked.component_id, vec_id) AS component_id,
    coalesce(linked.component_id, vec_id) = vec_id AS kept
FROM embeddings LEFT JOIN linked ON linked.id = vec_id
"""
