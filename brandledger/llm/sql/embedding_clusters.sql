-- Three rounds of Lloyd's algorithm with sixteen whole-number centroids, by comparing every vector
-- with every centroid.
WITH RECURSIVE points AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), rounds AS (
    SELECT 0 AS done, list(point ORDER BY sha256('1:' || vec_id), point)[:16] AS centroids
    FROM points
    UNION ALL
    SELECT done + 1, list(centroid ORDER BY cluster)
    FROM (
        SELECT done, cluster, list(mean ORDER BY component) AS centroid
        FROM (
            SELECT done, cluster, component, coalesce(
                floor(avg(point[component]) FILTER (cluster = nearest))::BIGINT,
                any_value(centroids[cluster][component])
            ) AS mean
            FROM (
                SELECT done, centroids, point,
                    [list_sum([(c[i] - point[i]) * (c[i] - point[i]) FOR i IN range(1, 65)])
                        FOR c IN centroids] AS distances,
                    list_position(distances, list_min(distances)) AS nearest
                FROM rounds, points
                WHERE done < 3
            ), range(1, 17) AS clusters (cluster), range(1, 65) AS components (component)
            WHERE cluster <= len(centroids)
            GROUP BY ALL
        )
        GROUP BY ALL
    )
    GROUP BY done
), assigned AS (
    SELECT vec_id, centroids,
        [list_sum([(c[i] - point[i]) * (c[i] - point[i]) FOR i IN range(1, 65)])
            FOR c IN centroids] AS distances,
        list_min(distances)::BIGINT AS distance,
        list_position(distances, list_min(distances)) AS nearest
    FROM rounds, points
    WHERE done = 3
)
SELECT vec_id, (nearest - 1)::INTEGER AS cluster, distance,
    sum(distance) OVER (PARTITION BY nearest)::BIGINT AS cluster_inertia,
    sum(distance) OVER ()::BIGINT AS inertia,
    sha256(array_to_string(centroids[nearest], ',')) AS centroid_sha256
FROM assigned
