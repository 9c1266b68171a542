-- stg_tags: every raw tag's id, name and game count, unchanged.
SELECT tag_id, name, games_count FROM raw_tags
