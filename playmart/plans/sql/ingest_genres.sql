-- ingest_genres: raw_genres after upserting the last record per id of every successful run.
WITH RECURSIVE landed AS (
  SELECT * FROM lookup_pages WHERE endpoint = 'genres'
  QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY fetch_id) = 1
), env AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object FROM landed
), pages AS (
  SELECT *,
    CASE WHEN is_object THEN coalesce(json_type(body, '$.results') = 'ARRAY', false) ELSE false END AS has_results,
    CASE WHEN is_object THEN coalesce(json_extract_string(body, '$.next'), '') <> '' ELSE false END AS has_next,
    CASE WHEN is_object AND json_type(body, '$.results') = 'ARRAY' THEN json_array_length(body, '$.results') ELSE 0 END AS n_results
  FROM env
), walk AS (
  SELECT run_id, 0 AS k, 0 AS pages_read, CAST(NULL AS VARCHAR) AS outcome FROM (SELECT DISTINCT run_id FROM landed)
  UNION ALL
  SELECT w.run_id, w.k + 1,
    w.pages_read + CASE WHEN p.fetch_id IS NOT NULL AND p.status = 200 AND p.is_object THEN 1 ELSE 0 END,
    CASE WHEN p.fetch_id IS NULL THEN 'missing' WHEN p.status <> 200 THEN 'error' WHEN NOT p.is_object THEN 'malformed'
         WHEN p.n_results = 0 THEN 'empty' WHEN NOT p.has_next THEN 'end' END
  FROM walk w LEFT JOIN pages p ON p.run_id = w.run_id AND p.page = w.k + 1
  WHERE w.outcome IS NULL
), runs AS (
  SELECT w.run_id, w.pages_read, f.first_fetched FROM walk w
  JOIN (SELECT run_id, min(fetched_at) AS first_fetched FROM landed GROUP BY run_id) f USING (run_id)
  WHERE w.outcome IN ('empty', 'end', 'cap')
), recs AS (
  SELECT p.run_id, r.first_fetched, p.page, unnest(json_extract(p.body, '$.results[*]')) AS rec,
         generate_subscripts(json_extract(p.body, '$.results[*]'), 1) - 1 AS position
  FROM pages p JOIN runs r ON p.run_id = r.run_id AND p.page <= r.pages_read WHERE p.has_results
), keyed AS (
  SELECT *, CASE WHEN json_type(rec, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(rec, '$.id') AS BIGINT) END AS rid FROM recs
), winners AS (
  SELECT * FROM keyed WHERE rid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY rid ORDER BY first_fetched DESC, run_id DESC, page DESC, position DESC) = 1
), rows AS (
  SELECT rid AS genre_id, json_extract_string(rec, '$.name') AS name, json_extract_string(rec, '$.slug') AS slug, TRY_CAST(json_extract_string(rec, '$.games_count') AS INTEGER) AS games_count, json_extract_string(rec, '$.image_background') AS image_background, CASE WHEN json_type(rec, '$.games') NOT IN ('NULL') THEN CAST(json_extract(rec, '$.games') AS VARCHAR) END AS games FROM winners
)
SELECT * FROM raw_genres WHERE genre_id NOT IN (SELECT genre_id FROM rows)
UNION ALL
SELECT * FROM rows
