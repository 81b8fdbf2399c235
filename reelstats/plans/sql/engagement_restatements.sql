, landings AS (
  SELECT DISTINCT k_media, k_date, k_ts, play_count, visitors FROM stats_k WHERE k_date IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER w AS number, lag(play_count) OVER w AS old_play_count, lag(visitors) OVER w AS old_visitors FROM landings
  WINDOW w AS (PARTITION BY k_media, k_date ORDER BY k_ts NULLS FIRST, play_count NULLS FIRST, visitors NULLS FIRST)
)
SELECT k_media AS media_id, k_date AS load_date, (row_number() OVER (PARTITION BY k_media, k_date ORDER BY number))::INTEGER AS revision,
       k_ts AS restated_at, old_play_count, play_count AS new_play_count, old_visitors, visitors AS new_visitors
FROM numbered
WHERE number > 1 AND (play_count IS DISTINCT FROM old_play_count OR visitors IS DISTINCT FROM old_visitors)
