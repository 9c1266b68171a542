-- analysis_games_tags_popularity: link rows per known tag.
WITH tag_links_elements AS (
  SELECT game_id, unnest(json_extract(tags, '$[*]')) AS e
  FROM raw_games
  WHERE CASE WHEN json_valid(tags) THEN json_type(tags) = 'ARRAY' ELSE false END
), tag_links_ids AS (
  SELECT game_id, TRY_CAST(json_extract_string(e, '$.id') AS DECIMAL(38, 9)) AS d FROM tag_links_elements
), tag_links AS (
  SELECT i.game_id, md5(CAST(i.game_id AS VARCHAR)) AS game_key, l.tag_id
  FROM tag_links_ids i JOIN raw_tags l ON l.tag_id = CASE WHEN i.d = floor(i.d) THEN CAST(i.d AS BIGINT) END
)
SELECT l.tag_id, d.name AS tag_name, count(*) AS tagged_game_count
FROM tag_links l JOIN raw_tags d USING (tag_id)
GROUP BY l.tag_id, d.name
ORDER BY tagged_game_count DESC
