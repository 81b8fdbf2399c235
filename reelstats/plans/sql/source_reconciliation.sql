, totals AS (
  SELECT media_id, load_date, play_count, lag(load_date) OVER w AS previous_load_date, play_count - lag(play_count) OVER w AS added_plays
  FROM fact WINDOW w AS (PARTITION BY media_id ORDER BY load_date)
), compared AS (
  SELECT t.media_id, t.load_date, t.previous_load_date, t.play_count AS stats_plays, a.stats.plays AS aggregated_plays,
         c.engagement_value AS curve_plays, t.added_plays,
         CASE WHEN d.k_media IS NOT NULL AND t.load_date - t.previous_load_date <= 15 THEN coalesce((
           SELECT sum(r.play_count) FROM daily_rows r WHERE r.media_id = t.media_id AND r.load_date = t.load_date
           AND r.stat_date > t.previous_load_date AND r.stat_date <= t.load_date), 0)::BIGINT END AS daily_plays
  FROM totals t
  LEFT JOIN agg_cur a ON a.k_media = t.media_id AND a.k_date = t.load_date
  LEFT JOIN curve_rows c ON c.media_id = t.media_id AND c.load_date = t.load_date AND c.second_index = 0
  LEFT JOIN daily_cur d ON d.k_media = t.media_id AND d.k_date = t.load_date
)
SELECT * FROM compared WHERE aggregated_plays <> stats_plays OR curve_plays <> stats_plays OR daily_plays <> added_plays
