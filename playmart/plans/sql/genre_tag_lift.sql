-- genre_tag_lift: support and lift of every genre and tag that share a game.
WITH g AS (
  SELECT DISTINCT game_id, CAST(d AS BIGINT) AS genre_id FROM (
    SELECT game_id, TRY_CAST(json_extract_string(e, '$.id') AS DECIMAL(38, 9)) AS d FROM (
      SELECT game_id, unnest(json_extract(genres, '$[*]')) AS e FROM raw_games
      WHERE CASE WHEN json_valid(genres) THEN json_type(genres) = 'ARRAY' ELSE false END))
  WHERE d = floor(d) AND CAST(d AS BIGINT) IN (SELECT genre_id FROM raw_genres)
), t AS (
  SELECT DISTINCT game_id, CAST(d AS BIGINT) AS tag_id FROM (
    SELECT game_id, TRY_CAST(json_extract_string(e, '$.id') AS DECIMAL(38, 9)) AS d FROM (
      SELECT game_id, unnest(json_extract(tags, '$[*]')) AS e FROM raw_games
      WHERE CASE WHEN json_valid(tags) THEN json_type(tags) = 'ARRAY' ELSE false END))
  WHERE d = floor(d) AND CAST(d AS BIGINT) IN (SELECT tag_id FROM raw_tags)
), b AS (SELECT genre_id, tag_id, count(*) AS n FROM g JOIN t USING (game_id) GROUP BY ALL),
  ng AS (SELECT genre_id, count(*) AS n FROM g GROUP BY ALL), nt AS (SELECT tag_id, count(*) AS n FROM t GROUP BY ALL),
  a AS (SELECT count(*) AS n FROM raw_games)
SELECT b.genre_id, rg.name AS genre_name, b.tag_id, rt.name AS tag_name, b.n AS game_count, b.n / a.n AS support,
       CAST(b.n * a.n AS DOUBLE) / (ng.n * nt.n) AS lift, b.n * a.n > ng.n * nt.n AS over_represented
FROM b JOIN ng USING (genre_id) JOIN nt USING (tag_id) JOIN raw_genres rg USING (genre_id) JOIN raw_tags rt USING (tag_id) CROSS JOIN a
