SELECT load_date, coalesce(sum(play_count), 0)::BIGINT AS play_count, coalesce(sum(visitors), 0)::BIGINT AS visitors,
       coalesce(sum(hours_watched), 0)::DOUBLE AS hours_watched, avg(play_rate) AS play_rate,
       avg(engagement) AS engagement
FROM selected GROUP BY load_date ORDER BY load_date
