-- fact_games: measures per game keyed by the surrogate key.
SELECT md5(CAST(game_id AS VARCHAR)) AS game_key, rating, ratings, ratings_count,
       reviews_text_count, playtime, metacritic
FROM raw_games
