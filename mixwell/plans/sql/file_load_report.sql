-- Per load of a file: lines by outcome under the line rules, and supersession.
WITH lines AS (
    SELECT * FROM point_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1
),
prepared AS (
    SELECT l.*, d.dim, d.delimiter,
           regexp_replace(l.value, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS body
    FROM lines l LEFT JOIN vector_datasets d ON l.dataset_id = d.dataset_id
),
tokenised AS (
    SELECT *,
           list_transform(
               CASE WHEN delimiter = ',' THEN string_split(body, ',') ELSE regexp_split_to_array(body, '[ \t]+') END,
               lambda t: regexp_replace(t, '^[ \t]+|[ \t]+$', '', 'g')) AS toks
    FROM prepared
),
classified AS (
    SELECT file_name, loaded_at, dataset_id,
           CASE
               WHEN dim IS NULL THEN 'unknown_dataset'
               WHEN body = '' THEN 'blank'
               WHEN len(toks) <> dim THEN 'wrong_count'
               WHEN NOT list_bool_and(list_transform(toks, lambda t: regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) THEN 'bad_token'
               WHEN NOT list_bool_and(list_transform(toks, lambda t: isfinite(TRY_CAST(t AS DOUBLE)))) THEN 'non_finite'
               ELSE NULL
           END AS reason
    FROM tokenised
),
per AS (
    SELECT file_name, loaded_at, min(dataset_id) AS dataset_id,
           count(*) AS n_lines,
           count(*) FILTER (WHERE reason IS NULL) AS n_accepted,
           count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected,
           count(*) FILTER (WHERE reason = 'unknown_dataset') AS n_unknown_dataset,
           count(*) FILTER (WHERE reason = 'blank') AS n_blank,
           count(*) FILTER (WHERE reason = 'wrong_count') AS n_wrong_count,
           count(*) FILTER (WHERE reason = 'bad_token') AS n_bad_token,
           count(*) FILTER (WHERE reason = 'non_finite') AS n_non_finite
    FROM classified GROUP BY file_name, loaded_at
)
SELECT file_name, loaded_at, dataset_id,
       CAST(n_lines AS BIGINT) AS n_lines, CAST(n_accepted AS BIGINT) AS n_accepted,
       CAST(n_rejected AS BIGINT) AS n_rejected, CAST(n_unknown_dataset AS BIGINT) AS n_unknown_dataset,
       CAST(n_blank AS BIGINT) AS n_blank, CAST(n_wrong_count AS BIGINT) AS n_wrong_count,
       CAST(n_bad_token AS BIGINT) AS n_bad_token, CAST(n_non_finite AS BIGINT) AS n_non_finite,
       loaded_at < max(loaded_at) OVER (PARTITION BY file_name) AS superseded
FROM per
