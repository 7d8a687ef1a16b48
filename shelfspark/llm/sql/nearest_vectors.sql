-- For each vector whose id is a multiple of 100, the ten others with the highest inner product after quantising.
WITH vectors AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: try_cast(floor(1024 * x::DOUBLE) AS BIGINT)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum(list_transform(list_zip(q.vector, c.vector), lambda pair: pair[1] * pair[2])), 0)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 100 = 0) q
    JOIN vectors c ON c.vec_id <> q.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
