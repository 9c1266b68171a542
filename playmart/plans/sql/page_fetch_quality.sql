-- page_fetch_quality: per requested day, landings, repeats, bad pages and records.
WITH landed AS (
  SELECT * FROM game_pages QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY fetch_id) = 1
), env AS (
  SELECT *,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
  FROM landed
), parsed AS (
  SELECT *,
         CASE WHEN is_object THEN coalesce(json_type(body, '$.results') = 'ARRAY', false) ELSE false END AS has_results,
         CASE WHEN is_object THEN coalesce(json_extract_string(body, '$.next'), '') <> '' ELSE false END AS has_next
  FROM env
), pages AS (
  SELECT *, CASE WHEN has_results THEN json_array_length(body, '$.results') ELSE 0 END AS n_results FROM parsed
), landed_rows AS (SELECT day, count(*) AS landed_rows FROM game_pages GROUP BY day)
SELECT p.day, any_value(l.landed_rows) AS landed_rows, count(*) AS fetches, any_value(l.landed_rows) - count(*) AS repeated_landings,
       count(*) FILTER (WHERE status <> 200) AS error_pages,
       count(*) FILTER (WHERE status = 200 AND NOT is_object) AS malformed_pages,
       count(*) FILTER (WHERE is_object AND NOT has_results) AS no_results_pages,
       count(*) FILTER (WHERE has_results AND n_results = 0) AS empty_pages,
       CAST(coalesce(sum(n_results), 0) AS BIGINT) AS records
FROM pages p JOIN landed_rows l USING (day)
GROUP BY p.day
