-- dim_platforms: platform id and name.
SELECT platform_id, name AS platform_name FROM raw_platforms
