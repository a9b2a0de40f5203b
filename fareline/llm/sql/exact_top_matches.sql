WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM (
    SELECT asking.vec_id AS query_id, asked.vec_id, list_dot_product(asking.components, asked.components)::BIGINT AS score
    FROM whole asking JOIN whole asked ON asking.vec_id <> asked.vec_id
    WHERE asking.vec_id % 50 = 0
)
QUALIFY rank <= 5
