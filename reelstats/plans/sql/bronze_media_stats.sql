SELECT k_media AS media_id, k_date AS load_date, ingested_at_utc, play_count, play_rate, engagement,
       hours_watched, visitors
FROM stats_cur
