WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * CAST(x AS DOUBLE))) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, CAST(list_inner_product(asked.steps, other.steps) AS BIGINT) AS score
    FROM vectors asked JOIN vectors other ON other.vec_id <> asked.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 20
