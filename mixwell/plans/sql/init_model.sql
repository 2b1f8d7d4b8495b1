-- Starting model per point set with at least three usable points: sampled
-- means, identity covariances, equal weights and a twin-mean flag.
WITH latest AS (
    SELECT *
    FROM points
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY arrived_at DESC) = 1
),
usable AS (
    SELECT l.point_id, l.dataset_id, l.features
    FROM latest l JOIN vector_datasets d ON l.dataset_id = d.dataset_id
    WHERE l.features IS NOT NULL AND len(l.features) = d.dim
      AND list_bool_and(list_transform(l.features, lambda x: coalesce(isfinite(x), false)))
),
ranked AS (
    SELECT dataset_id, point_id, features,
           row_number() OVER (PARTITION BY dataset_id ORDER BY md5('1:' || CAST(point_id AS VARCHAR)), point_id) AS rank
    FROM usable
),
sampled AS (
    SELECT *, count(*) OVER (PARTITION BY dataset_id) AS n,
           count(*) OVER (PARTITION BY dataset_id, list_transform(features, lambda x: x + 0.0)) AS same
    FROM ranked WHERE rank <= 3
)
SELECT dataset_id, CAST(rank - 1 AS INTEGER) AS component, CAST(1.0 AS DOUBLE) / 3 AS weight, features AS mean,
       list_transform(range(len(features)), lambda i: list_transform(range(len(features)), lambda j: CASE WHEN i = j THEN CAST(1.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END)) AS cov,
       same > 1 AS twin
FROM sampled
WHERE n >= 3
