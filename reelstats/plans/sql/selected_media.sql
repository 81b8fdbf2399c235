SELECT DISTINCT media_id, media_title, duration, status, media_type FROM selected
