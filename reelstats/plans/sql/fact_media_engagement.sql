SELECT media_id, play_count, play_rate, engagement, hours_watched, visitors, load_date, engagement_date,
       surrogate_key
FROM fact
