-- platform_rating_summary: rated games and min/max/mean rating per platform, each game once.
WITH platform_links_elements AS (
  SELECT game_id, unnest(json_extract(platforms, '$[*]')) AS e
  FROM raw_games
  WHERE CASE WHEN json_valid(platforms) THEN json_type(platforms) = 'ARRAY' ELSE false END
), platform_links_ids AS (
  SELECT game_id, TRY_CAST(json_extract_string(e, '$.platform.id') AS DECIMAL(38, 9)) AS d FROM platform_links_elements
), platform_links AS (
  SELECT i.game_id, md5(CAST(i.game_id AS VARCHAR)) AS game_key, l.platform_id
  FROM platform_links_ids i JOIN raw_platforms l ON l.platform_id = CASE WHEN i.d = floor(i.d) THEN CAST(i.d AS BIGINT) END
), rated AS (
  SELECT DISTINCT l.platform_id, l.game_id, g.rating
  FROM platform_links l JOIN raw_games g USING (game_id) WHERE g.rating IS NOT NULL
)
SELECT r.platform_id, d.name AS platform_name, count(*) AS rated_games, min(r.rating) AS min_rating,
       max(r.rating) AS max_rating, avg(CAST(r.rating AS DOUBLE)) AS avg_rating
FROM rated r JOIN raw_platforms d USING (platform_id)
GROUP BY r.platform_id, d.name
