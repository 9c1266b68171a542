-- dim_games: hashed surrogate key and descriptive attributes per game.
SELECT md5(CAST(game_id AS VARCHAR)) AS game_key, game_id, name AS game_name, slug AS game_slug,
       released, updated_at
FROM raw_games
