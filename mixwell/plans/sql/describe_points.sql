-- Per catalogued point set: raw rows, current points and why points are unusable.
WITH latest AS (
    SELECT *
    FROM points
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY arrived_at DESC) = 1
),
classified AS (
    SELECT l.dataset_id, l.features,
           CASE
               WHEN l.features IS NULL THEN 'null'
               WHEN len(l.features) <> d.dim THEN 'wrong_length'
               WHEN NOT list_bool_and(list_transform(l.features, lambda x: coalesce(isfinite(x), false))) THEN 'non_finite'
               ELSE 'usable'
           END AS kind
    FROM latest l JOIN vector_datasets d ON l.dataset_id = d.dataset_id
),
raw AS (SELECT dataset_id, count(*) AS n_rows FROM points GROUP BY dataset_id),
per AS (
    SELECT dataset_id,
           count(*) AS n_points,
           count(*) FILTER (WHERE kind = 'usable') AS n_usable,
           count(*) FILTER (WHERE kind = 'null') AS n_null,
           count(*) FILTER (WHERE kind = 'wrong_length') AS n_wrong_length,
           count(*) FILTER (WHERE kind = 'non_finite') AS n_non_finite,
           CAST(min(len(features)) AS INTEGER) AS min_length,
           CAST(max(len(features)) AS INTEGER) AS max_length
    FROM classified GROUP BY dataset_id
)
SELECT d.dataset_id, d.dim,
       CAST(coalesce(raw.n_rows, 0) AS BIGINT) AS n_rows,
       CAST(coalesce(per.n_points, 0) AS BIGINT) AS n_points,
       CAST(coalesce(per.n_usable, 0) AS BIGINT) AS n_usable,
       CAST(coalesce(per.n_null, 0) AS BIGINT) AS n_null,
       CAST(coalesce(per.n_wrong_length, 0) AS BIGINT) AS n_wrong_length,
       CAST(coalesce(per.n_non_finite, 0) AS BIGINT) AS n_non_finite,
       per.min_length, per.max_length
FROM vector_datasets d
LEFT JOIN raw ON raw.dataset_id = d.dataset_id
LEFT JOIN per ON per.dataset_id = d.dataset_id
