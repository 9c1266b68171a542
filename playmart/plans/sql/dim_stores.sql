-- dim_stores: store id, name and web domain.
SELECT store_id, name AS store_name, domain FROM raw_stores
