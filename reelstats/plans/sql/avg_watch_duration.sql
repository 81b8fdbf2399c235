SELECT media_id, load_date, play_count, hours_watched,
       CASE WHEN play_count <> 0 THEN hours_watched * 3600 / play_count END AS seconds_per_play
FROM fact
