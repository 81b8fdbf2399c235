SELECT source_id, media_id, media_title, duration, created_at, updated_at, status, media_type, archived,
       folder_name, folder_hashed_id, section, thumbnail_url, load_date,
       sha256(media_id || '||' || strftime(load_date, '%Y-%m-%d')) AS media_inventory_surrogate_key
FROM inventory_dim
