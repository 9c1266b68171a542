-- top_rated_games_per_genre: games of rank() <= 10 by rating within each genre, each game once.
WITH genre_links_elements AS (
  SELECT game_id, unnest(json_extract(genres, '$[*]')) AS e
  FROM raw_games
  WHERE CASE WHEN json_valid(genres) THEN json_type(genres) = 'ARRAY' ELSE false END
), genre_links_ids AS (
  SELECT game_id, TRY_CAST(json_extract_string(e, '$.id') AS DECIMAL(38, 9)) AS d FROM genre_links_elements
), genre_links AS (
  SELECT i.game_id, md5(CAST(i.game_id AS VARCHAR)) AS game_key, l.genre_id
  FROM genre_links_ids i JOIN raw_genres l ON l.genre_id = CASE WHEN i.d = floor(i.d) THEN CAST(i.d AS BIGINT) END
), rated AS (
  SELECT DISTINCT l.genre_id, g.game_id, g.name AS game_name, g.rating
  FROM genre_links l JOIN raw_games g USING (game_id) WHERE g.rating IS NOT NULL
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY genre_id ORDER BY rating DESC) AS INTEGER) AS genre_rank FROM rated
)
SELECT genre_id, game_id, game_name, rating, genre_rank FROM ranked WHERE genre_rank <= 10
