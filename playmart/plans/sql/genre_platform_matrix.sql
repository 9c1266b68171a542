-- genre_platform_matrix: distinct games per (genre, platform) and their mean rating, each game once.
WITH genre_links_elements AS (
  SELECT game_id, unnest(json_extract(genres, '$[*]')) AS e
  FROM raw_games
  WHERE CASE WHEN json_valid(genres) THEN json_type(genres) = 'ARRAY' ELSE false END
), genre_links_ids AS (
  SELECT game_id, TRY_CAST(json_extract_string(e, '$.id') AS DECIMAL(38, 9)) AS d FROM genre_links_elements
), genre_links AS (
  SELECT i.game_id, md5(CAST(i.game_id AS VARCHAR)) AS game_key, l.genre_id
  FROM genre_links_ids i JOIN raw_genres l ON l.genre_id = CASE WHEN i.d = floor(i.d) THEN CAST(i.d AS BIGINT) END
), platform_links_elements AS (
  SELECT game_id, unnest(json_extract(platforms, '$[*]')) AS e
  FROM raw_games
  WHERE CASE WHEN json_valid(platforms) THEN json_type(platforms) = 'ARRAY' ELSE false END
), platform_links_ids AS (
  SELECT game_id, TRY_CAST(json_extract_string(e, '$.platform.id') AS DECIMAL(38, 9)) AS d FROM platform_links_elements
), platform_links AS (
  SELECT i.game_id, md5(CAST(i.game_id AS VARCHAR)) AS game_key, l.platform_id
  FROM platform_links_ids i JOIN raw_platforms l ON l.platform_id = CASE WHEN i.d = floor(i.d) THEN CAST(i.d AS BIGINT) END
), pairs AS (
  SELECT DISTINCT gl.genre_id, pl.platform_id, gl.game_id
  FROM genre_links gl JOIN platform_links pl USING (game_id)
)
SELECT p.genre_id, p.platform_id, count(*) AS game_count, avg(CAST(g.rating AS DOUBLE)) AS avg_rating
FROM pairs p JOIN raw_games g USING (game_id)
GROUP BY p.genre_id, p.platform_id
