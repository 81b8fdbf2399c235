SELECT row_number() OVER (ORDER BY measure_value DESC, media_id)::INTEGER AS rank, media_id, media_title,
       load_date, measure_value
FROM (SELECT media_id, media_title, load_date, play_count::DOUBLE AS measure_value
      FROM (SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY load_date DESC) AS l_rn FROM engagement)
      WHERE l_rn = 1 AND play_count IS NOT NULL)
ORDER BY measure_value DESC, media_id
LIMIT 10
