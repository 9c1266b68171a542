-- analysis_top_games_by_platform: rank() of rated games by rating within each platform id.
WITH platform_links_elements AS (
  SELECT game_id, unnest(json_extract(platforms, '$[*]')) AS e
  FROM raw_games
  WHERE CASE WHEN json_valid(platforms) THEN json_type(platforms) = 'ARRAY' ELSE false END
), platform_links_ids AS (
  SELECT game_id, TRY_CAST(json_extract_string(e, '$.platform.id') AS DECIMAL(38, 9)) AS d FROM platform_links_elements
), platform_links AS (
  SELECT i.game_id, md5(CAST(i.game_id AS VARCHAR)) AS game_key, l.platform_id
  FROM platform_links_ids i JOIN raw_platforms l ON l.platform_id = CASE WHEN i.d = floor(i.d) THEN CAST(i.d AS BIGINT) END
)
SELECT d.name AS platform_name,
       CAST(rank() OVER (PARTITION BY l.platform_id ORDER BY g.rating DESC) AS INTEGER) AS platform_rank,
       g.name AS game_name, g.rating
FROM platform_links l JOIN raw_games g USING (game_id) JOIN raw_platforms d USING (platform_id)
WHERE g.rating IS NOT NULL
ORDER BY g.rating DESC
