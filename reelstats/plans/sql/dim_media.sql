SELECT media_id, hashed_id, source_id, media_title, duration, created_at, updated_at, status, media_type,
       load_date, media_surrogate_key
FROM dim
