-- dim_tags: tag id and name.
SELECT tag_id, name AS tag_name FROM raw_tags
