SELECT k_media AS media_id, k_date AS load_date, ingested_at_utc, engagement, engagement_data, rewatch_data
FROM curve_cur
