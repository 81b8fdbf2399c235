SELECT media_id, load_date, lag(load_date) OVER w AS previous_load_date,
       play_count - lag(play_count) OVER w AS plays_added,
       visitors - lag(visitors) OVER w AS visitors_added,
       hours_watched - lag(hours_watched) OVER w AS hours_added
FROM fact
WINDOW w AS (PARTITION BY media_id ORDER BY load_date)
