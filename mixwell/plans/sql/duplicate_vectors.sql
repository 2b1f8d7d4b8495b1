-- Groups of two or more usable points with equal vectors (-0.0 equals 0.0).
WITH latest AS (
    SELECT *
    FROM points
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY arrived_at DESC) = 1
),
usable AS (
    SELECT l.point_id, l.dataset_id, list_transform(l.features, lambda x: x + 0.0) AS features
    FROM latest l JOIN vector_datasets d ON l.dataset_id = d.dataset_id
    WHERE l.features IS NOT NULL AND len(l.features) = d.dim
      AND list_bool_and(list_transform(l.features, lambda x: coalesce(isfinite(x), false)))
)
SELECT dataset_id, min(point_id) AS min_point_id, features, count(*) AS n_points
FROM usable
GROUP BY dataset_id, features
HAVING count(*) >= 2
