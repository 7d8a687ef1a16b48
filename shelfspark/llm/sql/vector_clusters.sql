WITH RECURSIVE vectors AS (
    SELECT row_number() OVER () AS row, vec_id,
           list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), centroids AS (
    SELECT 0 AS round, (row_number() OVER (ORDER BY sha256('2:' || vec_id), vector) - 1)::INT AS cluster,
           vector AS centroid
    FROM vectors
    QUALIFY cluster < 40
    UNION ALL
    SELECT round + 1, cluster, coalesce(mean, centroid)
    FROM centroids LEFT JOIN (
        SELECT cluster, list(((total - (total % size + size) % size) // size)::BIGINT ORDER BY place) AS mean
        FROM (
            SELECT cluster, place, sum(vector[place]) AS total, count(*) AS size
            FROM (
                SELECT vector,
                       arg_min(cluster, (round(list_distance(vector::DOUBLE[], centroid) ** 2), cluster)) AS cluster
                FROM vectors, centroids
                GROUP BY row, vector
            ), range(1, 65) places(place)
            GROUP BY ALL
        )
        GROUP BY cluster
    ) USING (cluster)
    WHERE round < 5
), members AS (
    SELECT vec_id, cluster, centroid, round(list_distance(vector::DOUBLE[], centroid) ** 2)::BIGINT AS distance
    FROM vectors, centroids
    WHERE round = 5
    QUALIFY row_number() OVER (PARTITION BY row ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM members
