-- stg_stores: every raw store's id, name, domain, sample games and game count, unchanged.
SELECT store_id, name, domain, games, games_count FROM raw_stores
