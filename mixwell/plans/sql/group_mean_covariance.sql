-- Mean vector and population covariance of each point set's usable points.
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
elems AS (
    SELECT dataset_id, point_id, unnest(range(1, len(features) + 1)) AS i, unnest(features) AS v
    FROM usable
),
pairs AS (
    SELECT a.dataset_id, a.i, b.i AS j, covar_pop(a.v, b.v) AS c
    FROM elems a JOIN elems b ON a.dataset_id = b.dataset_id AND a.point_id = b.point_id
    GROUP BY a.dataset_id, a.i, b.i
),
cov_rows AS (SELECT dataset_id, i, list(c ORDER BY j) AS r FROM pairs GROUP BY dataset_id, i),
covs AS (SELECT dataset_id, list(r ORDER BY i) AS cov FROM cov_rows GROUP BY dataset_id),
means AS (
    SELECT dataset_id, list(m ORDER BY i) AS mean
    FROM (SELECT dataset_id, i, avg(v) AS m FROM elems GROUP BY dataset_id, i)
    GROUP BY dataset_id
),
counts AS (SELECT dataset_id, count(*) AS n_points FROM usable GROUP BY dataset_id)
SELECT c.dataset_id, c.n_points, m.mean, v.cov
FROM counts c JOIN means m USING (dataset_id) JOIN covs v USING (dataset_id)
