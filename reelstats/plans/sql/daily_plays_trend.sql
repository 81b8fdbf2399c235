, newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY media_id, stat_date ORDER BY load_date DESC) AS l_rn
                 FROM daily_rows) WHERE l_rn = 1
)
SELECT stat_date, count(DISTINCT media_id)::BIGINT AS media_count,
       coalesce(sum(load_count), 0)::BIGINT AS load_count, coalesce(sum(play_count), 0)::BIGINT AS play_count,
       coalesce(sum(hours_watched), 0)::DOUBLE AS hours_watched
FROM newest GROUP BY stat_date ORDER BY stat_date
