"""Brute-force DuckDB reference queries that the tests use to check the output of two jobs."""

NEAREST_BY_INNER_PRODUCT_SQL = """
WITH quantized AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM quantized q JOIN quantized c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, [coalesce(x, 0)::DOUBLE FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
), reachable AS (
    SELECT vec_id, other FROM links
    UNION
    SELECT r.vec_id, l.other FROM reachable r JOIN links l ON l.vec_id = r.other
), grouped AS (
    SELECT
        vec_id,
        (SELECT count(*) FROM links l WHERE l.vec_id = e.vec_id) AS n_links,
        least(vec_id, (SELECT min(other) FROM reachable r WHERE r.vec_id = e.vec_id)) AS component_id
    FROM embeddings e
)
SELECT *, vec_id = component_id AS kept FROM grouped
"""
