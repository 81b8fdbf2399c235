SELECT media_id, media_title, duration, status, media_type, archived, folder_name, section, created_at,
       updated_at, load_date
FROM inventory_dim
ORDER BY updated_at DESC NULLS LAST, media_id, load_date
