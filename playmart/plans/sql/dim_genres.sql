-- dim_genres: genre id and name.
SELECT genre_id, name AS genre_name FROM raw_genres
