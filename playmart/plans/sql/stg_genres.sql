-- stg_genres: every raw genre's id, name, game count and sample games, unchanged.
SELECT genre_id, name, games_count, games FROM raw_genres
