-- missing_fields_report: expected game fields that no record of a run's read pages carries.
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
), run_days AS (SELECT run_id, min(day) AS day FROM game_pages GROUP BY run_id),
scan AS (
  SELECT w.run_id, d.day, w.pages_read, w.records, w.outcome
  FROM walk w JOIN run_days d USING (run_id) WHERE w.outcome IS NOT NULL
), expected(field) AS (
  SELECT unnest(['id', 'slug', 'name', 'released', 'tba', 'background_image', 'rating', 'ratings', 'rating_top',
                 'ratings_count', 'reviews_text_count', 'added', 'added_by_status', 'metacritic', 'playtime',
                 'suggestions_count', 'updated', 'user_game', 'reviews_count', 'community_rating', 'saturated_color',
                 'dominant_color', 'platforms', 'parent_platforms', 'genres', 'stores', 'clip', 'tags', 'esrb_rating',
                 'short_screenshots'])
), read_records AS (
  SELECT s.run_id, s.day, r.record
  FROM scan s
  JOIN pages p ON p.run_id = s.run_id AND p.page <= s.pages_read AND p.status = 200 AND p.has_results
  CROSS JOIN LATERAL (SELECT unnest(json_extract(p.body, '$.results[*]')) AS record) r
  WHERE s.outcome IN ('end', 'empty', 'cap') AND s.records > 0
), present AS (
  SELECT DISTINCT run_id, unnest(json_keys(record)) AS field
  FROM read_records WHERE json_type(record) = 'OBJECT'
), runs AS (SELECT DISTINCT run_id, day FROM read_records)
SELECT r.run_id, r.day, e.field
FROM runs r CROSS JOIN expected e
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.run_id = r.run_id AND p.field = e.field)
