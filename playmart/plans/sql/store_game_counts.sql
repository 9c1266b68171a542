-- store_game_counts: distinct games and link rows per known store.
WITH store_links_elements AS (
  SELECT game_id, unnest(json_extract(stores, '$[*]')) AS e
  FROM raw_games
  WHERE CASE WHEN json_valid(stores) THEN json_type(stores) = 'ARRAY' ELSE false END
), store_links_ids AS (
  SELECT game_id, TRY_CAST(json_extract_string(e, '$.store.id') AS DECIMAL(38, 9)) AS d FROM store_links_elements
), store_links AS (
  SELECT i.game_id, md5(CAST(i.game_id AS VARCHAR)) AS game_key, l.store_id
  FROM store_links_ids i JOIN raw_stores l ON l.store_id = CASE WHEN i.d = floor(i.d) THEN CAST(i.d AS BIGINT) END
)
SELECT l.store_id, d.name AS store_name, d.domain, count(DISTINCT l.game_id) AS game_count, count(*) AS link_count
FROM store_links l JOIN raw_stores d USING (store_id)
GROUP BY l.store_id, d.name, d.domain
