-- Each distinct line's vector under the line rules, or null when rejected.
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
    SELECT line_id, file_name, line_no, value, loaded_at, dataset_id, toks,
           CASE
               WHEN dim IS NULL THEN 'unknown_dataset'
               WHEN body = '' THEN 'blank'
               WHEN len(toks) <> dim THEN 'wrong_count'
               WHEN NOT list_bool_and(list_transform(toks, lambda t: regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) THEN 'bad_token'
               WHEN NOT list_bool_and(list_transform(toks, lambda t: isfinite(TRY_CAST(t AS DOUBLE)))) THEN 'non_finite'
               ELSE NULL
           END AS reason
    FROM tokenised
)
SELECT line_id,
       CASE WHEN reason IS NULL THEN list_transform(toks, lambda t: CAST(t AS DOUBLE)) END AS features
FROM classified
