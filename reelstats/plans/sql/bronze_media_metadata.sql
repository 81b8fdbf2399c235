SELECT k_media AS media_id, k_date AS load_date, ingested_at_utc, id, hashed_id, name, duration, created, updated, status, type
FROM meta_cur
