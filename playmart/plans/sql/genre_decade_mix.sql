-- genre_decade_mix: distinct dated games per (genre, decade) and their share of the decade.
WITH genre_links_elements AS (
  SELECT game_id, unnest(json_extract(genres, '$[*]')) AS e
  FROM raw_games
  WHERE CASE WHEN json_valid(genres) THEN json_type(genres) = 'ARRAY' ELSE false END
), genre_links_ids AS (
  SELECT game_id, TRY_CAST(json_extract_string(e, '$.id') AS DECIMAL(38, 9)) AS d FROM genre_links_elements
), genre_links AS (
  SELECT i.game_id, md5(CAST(i.game_id AS VARCHAR)) AS game_key, l.genre_id
  FROM genre_links_ids i JOIN raw_genres l ON l.genre_id = CASE WHEN i.d = floor(i.d) THEN CAST(i.d AS BIGINT) END
), dated AS (
  SELECT DISTINCT l.genre_id, l.game_id, CAST(year(g.released) - year(g.released) % 10 AS INTEGER) AS decade
  FROM genre_links l JOIN raw_games g USING (game_id) WHERE g.released IS NOT NULL
), per_decade AS (SELECT decade, count(DISTINCT game_id) AS n FROM dated GROUP BY decade)
SELECT d.genre_id, r.name AS genre_name, d.decade, count(*) AS game_count,
       count(*) / any_value(pd.n) AS share
FROM dated d JOIN per_decade pd USING (decade) JOIN raw_genres r USING (genre_id)
GROUP BY d.genre_id, r.name, d.decade
