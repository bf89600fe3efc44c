WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT q.vec_id AS query_id,
       (row_number() OVER (PARTITION BY q.vec_id ORDER BY list_inner_product(q.vector, v.vector) DESC, v.vec_id))::INTEGER AS rank,
       v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
FROM vectors q JOIN vectors v ON q.vec_id % 20 = 0 AND q.vec_id <> v.vec_id
QUALIFY rank <= 20
