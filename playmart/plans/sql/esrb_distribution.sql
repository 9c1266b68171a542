-- esrb_distribution: games per slug of the esrb_rating object (NULL slug included).
SELECT CASE WHEN json_valid(esrb_rating) THEN
         CASE WHEN json_type(esrb_rating) = 'OBJECT' THEN json_extract_string(esrb_rating, '$.slug') END END AS esrb_slug,
       count(*) AS game_count
FROM raw_games
GROUP BY 1
