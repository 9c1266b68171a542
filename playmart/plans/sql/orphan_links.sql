-- orphan_links: array elements whose id no lookup knows (or that have none), per dimension and id.
WITH orphans AS (
SELECT 'genre' AS dimension, u AS unknown_id, game_id FROM (
  SELECT game_id, CASE WHEN d = floor(d) THEN CAST(d AS BIGINT) END AS u FROM (
    SELECT game_id, TRY_CAST(json_extract_string(e, '$.id') AS DECIMAL(38, 9)) AS d FROM (
      SELECT game_id, unnest(json_extract(genres, '$[*]')) AS e FROM raw_games
      WHERE CASE WHEN json_valid(genres) THEN json_type(genres) = 'ARRAY' ELSE false END)))
WHERE u IS NULL OR u NOT IN (SELECT genre_id FROM raw_genres)
UNION ALL
SELECT 'platform' AS dimension, u AS unknown_id, game_id FROM (
  SELECT game_id, CASE WHEN d = floor(d) THEN CAST(d AS BIGINT) END AS u FROM (
    SELECT game_id, TRY_CAST(json_extract_string(e, '$.platform.id') AS DECIMAL(38, 9)) AS d FROM (
      SELECT game_id, unnest(json_extract(platforms, '$[*]')) AS e FROM raw_games
      WHERE CASE WHEN json_valid(platforms) THEN json_type(platforms) = 'ARRAY' ELSE false END)))
WHERE u IS NULL OR u NOT IN (SELECT platform_id FROM raw_platforms)
UNION ALL
SELECT 'store' AS dimension, u AS unknown_id, game_id FROM (
  SELECT game_id, CASE WHEN d = floor(d) THEN CAST(d AS BIGINT) END AS u FROM (
    SELECT game_id, TRY_CAST(json_extract_string(e, '$.store.id') AS DECIMAL(38, 9)) AS d FROM (
      SELECT game_id, unnest(json_extract(stores, '$[*]')) AS e FROM raw_games
      WHERE CASE WHEN json_valid(stores) THEN json_type(stores) = 'ARRAY' ELSE false END)))
WHERE u IS NULL OR u NOT IN (SELECT store_id FROM raw_stores)
UNION ALL
SELECT 'tag' AS dimension, u AS unknown_id, game_id FROM (
  SELECT game_id, CASE WHEN d = floor(d) THEN CAST(d AS BIGINT) END AS u FROM (
    SELECT game_id, TRY_CAST(json_extract_string(e, '$.id') AS DECIMAL(38, 9)) AS d FROM (
      SELECT game_id, unnest(json_extract(tags, '$[*]')) AS e FROM raw_games
      WHERE CASE WHEN json_valid(tags) THEN json_type(tags) = 'ARRAY' ELSE false END)))
WHERE u IS NULL OR u NOT IN (SELECT tag_id FROM raw_tags)
)
SELECT dimension, unknown_id, count(*) AS links, count(DISTINCT game_id) AS games
FROM orphans GROUP BY dimension, unknown_id
