-- bridge_games_stores: one row per element of a game's stores array whose $.store.id id (integer,
-- numeric string or zero-fraction number) is a known store_id; repeats kept.
WITH arrays AS (
  SELECT game_id, stores AS j FROM raw_games
), elements AS (
  SELECT game_id, unnest(json_extract(j, '$[*]')) AS e
  FROM arrays
  WHERE CASE WHEN json_valid(j) THEN json_type(j) = 'ARRAY' ELSE false END
), ids AS (
  SELECT game_id, TRY_CAST(json_extract_string(e, '$.store.id') AS DECIMAL(38, 9)) AS d FROM elements
), ints AS (
  SELECT game_id, CASE WHEN d = floor(d) THEN CAST(d AS BIGINT) END AS store_id FROM ids
)
SELECT md5(CAST(i.game_id AS VARCHAR)) AS game_key, i.store_id
FROM ints i JOIN raw_stores l ON l.store_id = i.store_id
