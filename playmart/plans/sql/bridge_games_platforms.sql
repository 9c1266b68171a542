-- bridge_games_platforms: one row per element of a game's platforms array whose $.platform.id id (integer,
-- numeric string or zero-fraction number) is a known platform_id; repeats kept.
WITH arrays AS (
  SELECT game_id, platforms AS j FROM raw_games
), elements AS (
  SELECT game_id, unnest(json_extract(j, '$[*]')) AS e
  FROM arrays
  WHERE CASE WHEN json_valid(j) THEN json_type(j) = 'ARRAY' ELSE false END
), ids AS (
  SELECT game_id, TRY_CAST(json_extract_string(e, '$.platform.id') AS DECIMAL(38, 9)) AS d FROM elements
), ints AS (
  SELECT game_id, CASE WHEN d = floor(d) THEN CAST(d AS BIGINT) END AS platform_id FROM ids
)
SELECT md5(CAST(i.game_id AS VARCHAR)) AS game_key, i.platform_id
FROM ints i JOIN raw_platforms l ON l.platform_id = i.platform_id
