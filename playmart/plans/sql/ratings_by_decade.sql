-- ratings_by_decade: dated games and their mean rating per release decade.
SELECT CAST(year(released) - year(released) % 10 AS INTEGER) AS decade, count(*) AS game_count,
       avg(CAST(rating AS DOUBLE)) AS avg_rating
FROM raw_games WHERE released IS NOT NULL
GROUP BY 1
