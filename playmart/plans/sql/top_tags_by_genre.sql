-- top_tags_by_genre: distinct games per (genre, tag) and the tag's rank within the genre.
WITH genre_links_elements AS (
  SELECT game_id, unnest(json_extract(genres, '$[*]')) AS e
  FROM raw_games
  WHERE CASE WHEN json_valid(genres) THEN json_type(genres) = 'ARRAY' ELSE false END
), genre_links_ids AS (
  SELECT game_id, TRY_CAST(json_extract_string(e, '$.id') AS DECIMAL(38, 9)) AS d FROM genre_links_elements
), genre_links AS (
  SELECT i.game_id, md5(CAST(i.game_id AS VARCHAR)) AS game_key, l.genre_id
  FROM genre_links_ids i JOIN raw_genres l ON l.genre_id = CASE WHEN i.d = floor(i.d) THEN CAST(i.d AS BIGINT) END
), tag_links_elements AS (
  SELECT game_id, unnest(json_extract(tags, '$[*]')) AS e
  FROM raw_games
  WHERE CASE WHEN json_valid(tags) THEN json_type(tags) = 'ARRAY' ELSE false END
), tag_links_ids AS (
  SELECT game_id, TRY_CAST(json_extract_string(e, '$.id') AS DECIMAL(38, 9)) AS d FROM tag_links_elements
), tag_links AS (
  SELECT i.game_id, md5(CAST(i.game_id AS VARCHAR)) AS game_key, l.tag_id
  FROM tag_links_ids i JOIN raw_tags l ON l.tag_id = CASE WHEN i.d = floor(i.d) THEN CAST(i.d AS BIGINT) END
), pairs AS (
  SELECT gl.genre_id, tl.tag_id, count(DISTINCT gl.game_id) AS game_count
  FROM genre_links gl JOIN tag_links tl USING (game_id)
  GROUP BY gl.genre_id, tl.tag_id
)
SELECT p.genre_id, gd.name AS genre_name, p.tag_id, td.name AS tag_name, p.game_count,
       CAST(rank() OVER (PARTITION BY p.genre_id ORDER BY p.game_count DESC) AS INTEGER) AS tag_rank
FROM pairs p JOIN raw_genres gd USING (genre_id) JOIN raw_tags td USING (tag_id)
