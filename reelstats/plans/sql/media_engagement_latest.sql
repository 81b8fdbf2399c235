SELECT media_id, media_title, duration, status, media_type, play_count, play_rate, engagement, hours_watched,
       visitors, load_date, engagement_date, surrogate_key
FROM (SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY load_date DESC) AS l_rn FROM engagement)
WHERE l_rn = 1
