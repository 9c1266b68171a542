-- stg_platforms: every raw platform's id, name, game count and sample games, unchanged.
SELECT platform_id, name, games_count, games FROM raw_platforms
