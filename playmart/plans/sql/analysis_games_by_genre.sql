-- analysis_games_by_genre: distinct games and link-weighted mean rating per linked genre.
WITH genre_links_elements AS (
  SELECT game_id, unnest(json_extract(genres, '$[*]')) AS e
  FROM raw_games
  WHERE CASE WHEN json_valid(genres) THEN json_type(genres) = 'ARRAY' ELSE false END
), genre_links_ids AS (
  SELECT game_id, TRY_CAST(json_extract_string(e, '$.id') AS DECIMAL(38, 9)) AS d FROM genre_links_elements
), genre_links AS (
  SELECT i.game_id, md5(CAST(i.game_id AS VARCHAR)) AS game_key, l.genre_id
  FROM genre_links_ids i JOIN raw_genres l ON l.genre_id = CASE WHEN i.d = floor(i.d) THEN CAST(i.d AS BIGINT) END
)
SELECT l.genre_id, d.name AS genre_name, count(DISTINCT l.game_id) AS game_count,
       avg(CAST(g.rating AS DOUBLE)) AS avg_genre_rating
FROM genre_links l JOIN raw_games g USING (game_id) JOIN raw_genres d USING (genre_id)
GROUP BY l.genre_id, d.name
