SELECT k_media AS media_id, k_date AS load_date, ingested_at_utc, id, hashed_id, name, stats
FROM agg_cur
