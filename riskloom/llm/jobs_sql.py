"""Equivalent DuckDB queries for the corpus jobs that can be fully expressed in SQL."""

EXACT_DUPLICATE_GROUPS = r"""
WITH digested AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_code_points,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
), grouped AS (
    SELECT doc_id, text_sha256,
        first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_code_points DESC, doc_id) AS keep_id,
        count(*) OVER (PARTITION BY text_sha256) AS group_size
    FROM digested
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM grouped
"""

HIGHEST_INNER_PRODUCTS = """
WITH components AS (
    SELECT vec_id, unnest(range(len(embedding))) AS place, unnest(embedding)::DOUBLE AS x FROM embeddings
), whole AS (
    SELECT vec_id, place, floor(1024 * x) AS x FROM components
    WHERE vec_id NOT IN (SELECT vec_id FROM components WHERE x IS NULL OR NOT isfinite(x))
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.x * c.x)::BIGINT AS score
    FROM whole q JOIN whole c ON q.place = c.place AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
    GROUP BY q.vec_id, c.vec_id
), ranked AS (
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
        vec_id, score
    FROM scores
)
SELECT * FROM ranked WHERE rank <= 10
"""
