-- platform_game_counts: distinct games and link rows per known platform.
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
SELECT l.platform_id, d.name AS platform_name, count(DISTINCT l.game_id) AS game_count, count(*) AS link_count
FROM platform_links l JOIN raw_platforms d USING (platform_id)
GROUP BY l.platform_id, d.name
