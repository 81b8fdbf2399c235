SELECT media_id, stat_date, load_date, load_count, play_count, hours_watched
FROM (SELECT *, row_number() OVER (PARTITION BY media_id, stat_date ORDER BY load_date DESC) AS l_rn
      FROM daily_rows)
WHERE l_rn = 1
