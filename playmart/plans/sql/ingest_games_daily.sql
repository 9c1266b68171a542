-- ingest_games_daily: raw_games after upserting the winning records of every successful run.
WITH RECURSIVE landed AS (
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
), walk AS (
  SELECT run_id, 0 AS k, 0 AS pages_read, 0 AS empty_pages, CAST(0 AS BIGINT) AS records, CAST(NULL AS VARCHAR) AS outcome
  FROM (SELECT DISTINCT run_id FROM game_pages)
  UNION ALL
  SELECT w.run_id, w.k + 1,
         w.pages_read + CASE WHEN p.fetch_id IS NOT NULL AND p.status = 200 AND p.is_object THEN 1 ELSE 0 END,
         w.empty_pages + CASE WHEN p.fetch_id IS NOT NULL AND p.status = 200 AND p.is_object AND p.n_results = 0 THEN 1 ELSE 0 END,
         w.records + CASE WHEN p.fetch_id IS NOT NULL AND p.status = 200 AND p.is_object THEN p.n_results ELSE 0 END,
         CASE WHEN p.fetch_id IS NULL THEN 'missing'
              WHEN p.status <> 200 THEN 'error'
              WHEN NOT p.is_object THEN 'malformed'
              WHEN p.n_results = 0 THEN 'empty' WHEN NOT p.has_next THEN 'end'
              WHEN w.k + 1 = 20 THEN 'cap' END
  FROM walk w LEFT JOIN pages p ON p.run_id = w.run_id AND p.page = w.k + 1
  WHERE w.outcome IS NULL
), runs AS (
  SELECT w.run_id, w.pages_read, f.first_fetched FROM walk w
  JOIN (SELECT run_id, min(fetched_at) AS first_fetched FROM game_pages GROUP BY run_id) f USING (run_id)
  WHERE w.outcome IN ('empty', 'end', 'cap')
), read_pages AS (
  SELECT p.*, r.first_fetched FROM pages p JOIN runs r ON p.run_id = r.run_id AND p.page <= r.pages_read
), recs AS (
  SELECT run_id, first_fetched, page, unnest(json_extract(body, '$.results[*]')) AS rec,
         generate_subscripts(json_extract(body, '$.results[*]'), 1) - 1 AS position
  FROM read_pages WHERE has_results
), fields AS (
  SELECT *,
    CASE WHEN json_type(rec, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(rec, '$.id') AS BIGINT) END AS gid,
    json_extract_string(rec, '$.released') AS released_t,
    TRY_CAST(json_extract_string(rec, '$.rating') AS DECIMAL(38, 12)) AS rating_n,
    TRY_CAST(json_extract_string(rec, '$.rating_top') AS DECIMAL(38, 12)) AS rating_top_n,
    TRY_CAST(json_extract_string(rec, '$.metacritic') AS DECIMAL(38, 12)) AS metacritic_n,
    TRY_CAST(json_extract_string(rec, '$.playtime') AS DECIMAL(38, 12)) AS playtime_n,
    CASE WHEN regexp_full_match(json_extract_string(rec, '$.updated'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(json_extract_string(rec, '$.updated'), '%Y-%m-%dT%H:%M:%S') END AS updated_at
  FROM recs
), checked AS (
  SELECT *,
    (released_t IS NOT NULL AND NOT coalesce(regexp_full_match(released_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                             AND try_strptime(released_t, '%Y-%m-%d') IS NOT NULL, false))
    OR (json_extract_string(rec, '$.rating') IS NOT NULL AND (rating_n IS NULL OR abs(round(rating_n, 2)) >= 10))
    OR (json_extract_string(rec, '$.rating_top') IS NOT NULL AND (rating_top_n IS NULL OR abs(round(rating_top_n, 2)) >= 1000))
    OR (json_extract_string(rec, '$.metacritic') IS NOT NULL AND (metacritic_n IS NULL OR abs(round(metacritic_n, 2)) >= 1000))
    OR (json_extract_string(rec, '$.playtime') IS NOT NULL AND (playtime_n IS NULL OR abs(round(playtime_n, 2)) >= 1000)) AS bad
  FROM fields
), good AS (
  SELECT * FROM checked WHERE run_id NOT IN (SELECT run_id FROM checked WHERE bad) AND gid IS NOT NULL
), winners AS (
  SELECT * FROM good QUALIFY row_number() OVER (
    PARTITION BY gid ORDER BY first_fetched DESC, run_id DESC, updated_at IS NOT NULL DESC, updated_at DESC, page DESC, position DESC) = 1
), rows AS (
  SELECT gid AS game_id,
    json_extract_string(rec, '$.name') AS name, json_extract_string(rec, '$.slug') AS slug,
    CAST(try_strptime(released_t, '%Y-%m-%d') AS DATE) AS released,
    CASE WHEN json_type(rec, '$.tba') = 'BOOLEAN' THEN CAST(json_extract(rec, '$.tba') AS BOOLEAN) END AS tba,
    json_extract_string(rec, '$.background_image') AS background_image,
    CAST(round(rating_n, 2) AS DECIMAL(3, 2)) AS rating,
    CASE WHEN json_type(rec, '$.ratings') NOT IN ('NULL') THEN CAST(json_extract(rec, '$.ratings') AS VARCHAR) END AS ratings,
    CAST(round(rating_top_n, 2) AS DECIMAL(5, 2)) AS rating_top,
    TRY_CAST(json_extract_string(rec, '$.ratings_count') AS INTEGER) AS ratings_count,
    TRY_CAST(json_extract_string(rec, '$.reviews_text_count') AS INTEGER) AS reviews_text_count,
    CAST(round(metacritic_n, 2) AS DECIMAL(5, 2)) AS metacritic,
    TRY_CAST(json_extract_string(rec, '$.added') AS INTEGER) AS added,
    CASE WHEN json_type(rec, '$.added_by_status') NOT IN ('NULL') THEN CAST(json_extract(rec, '$.added_by_status') AS VARCHAR) END AS added_by_status,
    CAST(round(playtime_n, 2) AS DECIMAL(5, 2)) AS playtime,
    TRY_CAST(json_extract_string(rec, '$.suggestions_count') AS INTEGER) AS suggestions_count,
    updated_at,
    TRY_CAST(json_extract_string(rec, '$.reviews_count') AS INTEGER) AS reviews_count,
    CASE WHEN json_type(rec, '$.platforms') NOT IN ('NULL') THEN CAST(json_extract(rec, '$.platforms') AS VARCHAR) END AS platforms,
    CASE WHEN json_type(rec, '$.genres') NOT IN ('NULL') THEN CAST(json_extract(rec, '$.genres') AS VARCHAR) END AS genres,
    CASE WHEN json_type(rec, '$.stores') NOT IN ('NULL') THEN CAST(json_extract(rec, '$.stores') AS VARCHAR) END AS stores,
    CASE WHEN json_type(rec, '$.tags') NOT IN ('NULL') THEN CAST(json_extract(rec, '$.tags') AS VARCHAR) END AS tags,
    CASE WHEN json_type(rec, '$.esrb_rating') NOT IN ('NULL') THEN CAST(json_extract(rec, '$.esrb_rating') AS VARCHAR) END AS esrb_rating
  FROM winners
)
SELECT * FROM raw_games WHERE game_id NOT IN (SELECT game_id FROM rows)
UNION ALL
SELECT * FROM rows
