-- report_games: fact and game attributes times every combination of named links.
WITH platform_links_elements AS (
  SELECT game_id, unnest(json_extract(platforms, '$[*]')) AS e
  FROM raw_games
  WHERE CASE WHEN json_valid(platforms) THEN json_type(platforms) = 'ARRAY' ELSE false END
), platform_links_ids AS (
  SELECT game_id, TRY_CAST(json_extract_string(e, '$.platform.id') AS DECIMAL(38, 9)) AS d FROM platform_links_elements
), platform_links AS (
  SELECT i.game_id, md5(CAST(i.game_id AS VARCHAR)) AS game_key, l.platform_id
  FROM platform_links_ids i JOIN raw_platforms l ON l.platform_id = CASE WHEN i.d = floor(i.d) THEN CAST(i.d AS BIGINT) END
), genre_links_elements AS (
  SELECT game_id, unnest(json_extract(genres, '$[*]')) AS e
  FROM raw_games
  WHERE CASE WHEN json_valid(genres) THEN json_type(genres) = 'ARRAY' ELSE false END
), genre_links_ids AS (
  SELECT game_id, TRY_CAST(json_extract_string(e, '$.id') AS DECIMAL(38, 9)) AS d FROM genre_links_elements
), genre_links AS (
  SELECT i.game_id, md5(CAST(i.game_id AS VARCHAR)) AS game_key, l.genre_id
  FROM genre_links_ids i JOIN raw_genres l ON l.genre_id = CASE WHEN i.d = floor(i.d) THEN CAST(i.d AS BIGINT) END
), store_links_elements AS (
  SELECT game_id, unnest(json_extract(stores, '$[*]')) AS e
  FROM raw_games
  WHERE CASE WHEN json_valid(stores) THEN json_type(stores) = 'ARRAY' ELSE false END
), store_links_ids AS (
  SELECT game_id, TRY_CAST(json_extract_string(e, '$.store.id') AS DECIMAL(38, 9)) AS d FROM store_links_elements
), store_links AS (
  SELECT i.game_id, md5(CAST(i.game_id AS VARCHAR)) AS game_key, l.store_id
  FROM store_links_ids i JOIN raw_stores l ON l.store_id = CASE WHEN i.d = floor(i.d) THEN CAST(i.d AS BIGINT) END
), tag_links_elements AS (
  SELECT game_id, unnest(json_extract(tags, '$[*]')) AS e
  FROM raw_games
  WHERE CASE WHEN json_valid(tags) THEN json_type(tags) = 'ARRAY' ELSE false END
), tag_links_ids AS (
  SELECT game_id, TRY_CAST(json_extract_string(e, '$.id') AS DECIMAL(38, 9)) AS d FROM tag_links_elements
), tag_links AS (
  SELECT i.game_id, md5(CAST(i.game_id AS VARCHAR)) AS game_key, l.tag_id
  FROM tag_links_ids i JOIN raw_tags l ON l.tag_id = CASE WHEN i.d = floor(i.d) THEN CAST(i.d AS BIGINT) END
)
SELECT g.rating, g.ratings, g.ratings_count, g.reviews_text_count, g.playtime, g.metacritic,
       g.game_id, g.name AS game_name, g.slug AS game_slug, g.released, g.updated_at,
       pn.name AS platform_name, gn.name AS genre_name, sn.name AS store_name, sn.domain, tn.name AS tag_name
FROM raw_games g
LEFT JOIN (SELECT l.game_id, d.name FROM platform_links l JOIN raw_platforms d USING (platform_id)) pn ON pn.game_id = g.game_id
LEFT JOIN (SELECT l.game_id, d.name FROM genre_links l JOIN raw_genres d USING (genre_id)) gn ON gn.game_id = g.game_id
LEFT JOIN (SELECT l.game_id, d.name, d.domain FROM store_links l JOIN raw_stores d USING (store_id)) sn ON sn.game_id = g.game_id
LEFT JOIN (SELECT l.game_id, d.name FROM tag_links l JOIN raw_tags d USING (tag_id)) tn ON tn.game_id = g.game_id
