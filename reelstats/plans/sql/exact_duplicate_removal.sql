SELECT DISTINCT source_path, media_id, load_date, ingested_at_utc, play_count, play_rate, engagement,
       hours_watched, visitors
FROM stats_docs
