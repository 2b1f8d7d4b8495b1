-- Three usable points per point set in MD5 order of '1:<point_id>', ties by id.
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
)
SELECT dataset_id, CAST(rank AS INTEGER) AS rank, point_id, features
FROM ranked
WHERE rank <= 3
