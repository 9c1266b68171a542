-- bridge_games_genres: one row per element of a game's genres array whose $.id id (integer,
-- numeric string or zero-fraction number) is a known genre_id; repeats kept.
WITH arrays AS (
  SELECT game_id, genres AS j FROM raw_games
), elements AS (
  SELECT game_id, unnest(json_extract(j, '$[*]')) AS e
  FROM arrays
  WHERE CASE WHEN json_valid(j) THEN json_type(j) = 'ARRAY' ELSE false END
), ids AS (
  SELECT game_id, TRY_CAST(json_extract_string(e, '$.id') AS DECIMAL(38, 9)) AS d FROM elements
), ints AS (
  SELECT game_id, CASE WHEN d = floor(d) THEN CAST(d AS BIGINT) END AS genre_id FROM ids
)
SELECT md5(CAST(i.game_id AS VARCHAR)) AS game_key, i.genre_id
FROM ints i JOIN raw_genres l ON l.genre_id = i.genre_id
