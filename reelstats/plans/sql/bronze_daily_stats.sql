SELECT k_media AS media_id, k_date AS load_date, ingested_at_utc, records
FROM daily_cur
