"""Brute-force DuckDB implementations of the corpus queries that can be expressed in SQL."""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS components FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ), scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.components, c.components)::BIGINT AS score
        FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id WHERE q.vec_id % 50 = 0
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scores QUALIFY rank <= 5
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_CONTAMINATION = f"""
    WITH docs AS MATERIALIZED (
        SELECT doc_id, {_WORDS} AS words FROM documents
    ), windows AS MATERIALIZED (
        SELECT DISTINCT item_id, width, array_to_string(words[place : place + width - 1], ' ') AS phrase
        FROM (
            SELECT *, unnest(range(1, len(words) - width + 2)) AS place
            FROM (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark) WHERE width > 0
        )
    ), passages AS (
        SELECT doc_id, width, generate_subscripts(phrases, 1) AS place, unnest(phrases) AS phrase
        FROM (
            SELECT doc_id, width, list_transform(
                range(1, len(words) - width + 2), lambda place: array_to_string(words[place : place + width - 1], ' ')
            ) AS phrases
            FROM docs, (SELECT DISTINCT width FROM windows)
        )
    ), hits AS (
        SELECT doc_id, item_id::TEXT AS item, unnest(range(place, place + width)) AS word
        FROM passages JOIN windows USING (width, phrase)
    )
    SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""
