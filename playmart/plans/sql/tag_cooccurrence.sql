-- tag_cooccurrence: distinct games shared by each pair of known tags.
WITH tag_links_elements AS (
  SELECT game_id, unnest(json_extract(tags, '$[*]')) AS e
  FROM raw_games
  WHERE CASE WHEN json_valid(tags) THEN json_type(tags) = 'ARRAY' ELSE false END
), tag_links_ids AS (
  SELECT game_id, TRY_CAST(json_extract_string(e, '$.id') AS DECIMAL(38, 9)) AS d FROM tag_links_elements
), tag_links AS (
  SELECT i.game_id, md5(CAST(i.game_id AS VARCHAR)) AS game_key, l.tag_id
  FROM tag_links_ids i JOIN raw_tags l ON l.tag_id = CASE WHEN i.d = floor(i.d) THEN CAST(i.d AS BIGINT) END
), sets AS (SELECT DISTINCT game_id, tag_id FROM tag_links)
SELECT a.tag_id AS tag_a, b.tag_id AS tag_b, count(*) AS shared_games
FROM sets a JOIN sets b ON a.game_id = b.game_id AND a.tag_id < b.tag_id
GROUP BY 1, 2
