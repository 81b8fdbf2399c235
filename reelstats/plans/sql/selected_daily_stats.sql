SELECT r.media_id, d.media_title, r.load_date, r.stat_date, r.load_count, r.play_count, r.hours_watched
FROM daily_rows r JOIN dim d ON d.media_id = r.media_id AND d.load_date = r.load_date
WHERE d.media_title IN (SELECT media_title FROM engagement WHERE media_title IS NOT NULL)
  AND r.load_date IN (SELECT load_date FROM engagement)
