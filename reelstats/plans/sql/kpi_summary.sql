SELECT coalesce(sum(play_count), 0)::BIGINT AS total_plays, coalesce(sum(visitors), 0)::BIGINT AS total_visitors,
       coalesce(sum(hours_watched), 0)::DOUBLE AS total_hours, avg(play_rate) AS avg_play_rate,
       avg(engagement) AS avg_engagement
FROM selected
