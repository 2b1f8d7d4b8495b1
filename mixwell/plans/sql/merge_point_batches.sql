-- Final target of the day-by-day upsert: the latest arrival of every point_id.
SELECT point_id, dataset_id, segment, features, observed_at, arrived_at
FROM points
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY arrived_at DESC) = 1
