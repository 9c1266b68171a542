-- stg_games: the 17 staged columns of every raw game, unchanged.
SELECT game_id, name, slug, tba, rating, stores, genres, tags, ratings, playtime, released,
       platforms, metacritic, rating_top, updated_at, ratings_count, reviews_text_count
FROM raw_games
