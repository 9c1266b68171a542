-- lookup_count_drift: declared game count of each lookup row against distinct linked games.
WITH genre_links_elements AS (
  SELECT game_id, unnest(json_extract(genres, '$[*]')) AS e
  FROM raw_games
  WHERE CASE WHEN json_valid(genres) THEN json_type(genres) = 'ARRAY' ELSE false END
), genre_links_ids AS (
  SELECT game_id, TRY_CAST(json_extract_string(e, '$.id') AS DECIMAL(38, 9)) AS d FROM genre_links_elements
), genre_links AS (
  SELECT i.game_id, md5(CAST(i.game_id AS VARCHAR)) AS game_key, l.genre_id
  FROM genre_links_ids i JOIN raw_genres l ON l.genre_id = CASE WHEN i.d = floor(i.d) THEN CAST(i.d AS BIGINT) END
), platform_links_elements AS (
  SELECT game_id, unnest(json_extract(platforms, '$[*]')) AS e
  FROM raw_games
  WHERE CASE WHEN json_valid(platforms) THEN json_type(platforms) = 'ARRAY' ELSE false END
), platform_links_ids AS (
  SELECT game_id, TRY_CAST(json_extract_string(e, '$.platform.id') AS DECIMAL(38, 9)) AS d FROM platform_links_elements
), platform_links AS (
  SELECT i.game_id, md5(CAST(i.game_id AS VARCHAR)) AS game_key, l.platform_id
  FROM platform_links_ids i JOIN raw_platforms l ON l.platform_id = CASE WHEN i.d = floor(i.d) THEN CAST(i.d AS BIGINT) END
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
SELECT 'genre' AS dimension, l.genre_id AS id, l.games_count AS declared,
       coalesce(b.n, 0) AS linked_games, l.games_count - coalesce(b.n, 0) AS difference
FROM raw_genres l LEFT JOIN (SELECT genre_id, count(DISTINCT game_id) AS n FROM genre_links GROUP BY genre_id) b USING (genre_id)
UNION ALL
SELECT 'platform' AS dimension, l.platform_id AS id, l.games_count AS declared,
       coalesce(b.n, 0) AS linked_games, l.games_count - coalesce(b.n, 0) AS difference
FROM raw_platforms l LEFT JOIN (SELECT platform_id, count(DISTINCT game_id) AS n FROM platform_links GROUP BY platform_id) b USING (platform_id)
UNION ALL
SELECT 'store' AS dimension, l.store_id AS id, l.games_count AS declared,
       coalesce(b.n, 0) AS linked_games, l.games_count - coalesce(b.n, 0) AS difference
FROM raw_stores l LEFT JOIN (SELECT store_id, count(DISTINCT game_id) AS n FROM store_links GROUP BY store_id) b USING (store_id)
UNION ALL
SELECT 'tag' AS dimension, l.tag_id AS id, l.games_count AS declared,
       coalesce(b.n, 0) AS linked_games, l.games_count - coalesce(b.n, 0) AS difference
FROM raw_tags l LEFT JOIN (SELECT tag_id, count(DISTINCT game_id) AS n FROM tag_links GROUP BY tag_id) b USING (tag_id)
