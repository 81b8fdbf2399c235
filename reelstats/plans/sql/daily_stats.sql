SELECT r.media_id, d.media_title, r.load_date, r.stat_date, r.load_count, r.play_count, r.hours_watched
FROM daily_rows r LEFT JOIN dim d ON d.media_id = r.media_id AND d.load_date = r.load_date
ORDER BY r.stat_date DESC, r.media_id, r.load_date DESC
