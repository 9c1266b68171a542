-- releases_by_month: games released per calendar month and how many are marked tba.
SELECT CAST(date_trunc('month', released) AS DATE) AS month, count(*) AS game_count,
       count(*) FILTER (WHERE tba) AS tba_count
FROM raw_games WHERE released IS NOT NULL
GROUP BY 1
