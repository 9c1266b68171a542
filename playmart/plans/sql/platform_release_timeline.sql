-- platform_release_timeline: distinct games released per platform and month.
WITH p AS (
  SELECT DISTINCT game_id, CAST(d AS BIGINT) AS platform_id FROM (
    SELECT game_id, TRY_CAST(json_extract_string(e, '$.platform.id') AS DECIMAL(38, 9)) AS d FROM (
      SELECT game_id, unnest(json_extract(platforms, '$[*]')) AS e FROM raw_games
      WHERE CASE WHEN json_valid(platforms) THEN json_type(platforms) = 'ARRAY' ELSE false END))
  WHERE d = floor(d) AND CAST(d AS BIGINT) IN (SELECT platform_id FROM raw_platforms)
)
SELECT platform_id, any_value(l.name) AS platform_name, CAST(date_trunc('month', g.released) AS DATE) AS month, count(*) AS game_count
FROM p JOIN raw_games g USING (game_id) JOIN raw_platforms l USING (platform_id)
WHERE g.released IS NOT NULL
GROUP BY platform_id, month
