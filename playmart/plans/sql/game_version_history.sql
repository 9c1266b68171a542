-- game_version_history: one row per (game, update time), last fetch kept, with its validity interval.
WITH landed AS (
  SELECT * FROM game_pages QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY fetch_id) = 1
), env AS (
  SELECT *,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
  FROM landed
), parsed AS (
  SELECT *,
         CASE WHEN is_object THEN coalesce(json_type(body, '$.results') = 'ARRAY', false) ELSE false END AS has_results,
         CASE WHEN is_object THEN coalesce(json_extract_string(body, '$.next'), '') <> '' ELSE false END AS has_next
  FROM env
), pages AS (
  SELECT *, CASE WHEN has_results THEN json_array_length(body, '$.results') ELSE 0 END AS n_results FROM parsed
), records AS (
  SELECT fetch_id, run_id, day, page, fetched_at,
         unnest(json_extract(body, '$.results[*]')) AS record,
         CAST(generate_subscripts(json_extract(body, '$.results[*]'), 1) - 1 AS INTEGER) AS position
  FROM pages WHERE status = 200 AND has_results
), typed AS (
  SELECT *,
         CASE WHEN json_type(record, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(record, '$.id') AS BIGINT) END AS game_id,
         CASE WHEN json_type(record, '$.updated') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(record, '$.updated'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(json_extract_string(record, '$.updated'), '%Y-%m-%dT%H:%M:%S') END AS updated
  FROM records
), kept AS (
  SELECT * FROM typed WHERE game_id IS NOT NULL AND updated IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id, updated ORDER BY fetched_at DESC, fetch_id DESC, position DESC) = 1
)
SELECT game_id, updated AS valid_from, lead(updated) OVER (PARTITION BY game_id ORDER BY updated) AS valid_to,
       lead(updated) OVER (PARTITION BY game_id ORDER BY updated) IS NULL AS is_current,
       json_extract_string(record, '$.name') AS name, TRY_CAST(json_extract_string(record, '$.rating') AS DOUBLE) AS rating
FROM kept
