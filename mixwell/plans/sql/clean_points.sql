-- Usable points: the latest arrival of each point_id, kept when its point
-- set is catalogued and its features hold exactly dim finite numbers.
WITH latest AS (
    SELECT *
    FROM points
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY arrived_at DESC) = 1
)
SELECT l.point_id, l.dataset_id, l.segment, l.features, l.observed_at, l.arrived_at
FROM latest l
JOIN vector_datasets d ON l.dataset_id = d.dataset_id
WHERE l.features IS NOT NULL
  AND len(l.features) = d.dim
  AND list_bool_and(list_transform(l.features, lambda x: coalesce(isfinite(x), false)))
