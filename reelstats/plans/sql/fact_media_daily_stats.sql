SELECT media_id, load_date, stat_date, load_count, play_count, hours_watched,
       sha256(media_id || '||' || strftime(stat_date, '%Y-%m-%d')) AS daily_surrogate_key
FROM daily_rows
