SELECT media_id, load_date, stat_date, load_count, play_count, hours_watched FROM daily_rows
