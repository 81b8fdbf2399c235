, counted AS (
  SELECT i.*, f.play_count, f.visitors, f.hours_watched, f.play_rate, f.engagement
  FROM (SELECT * FROM inventory_dim QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY load_date DESC) = 1) i
  LEFT JOIN (SELECT * FROM fact QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY load_date DESC) = 1) f USING (media_id)
), folder_names AS (
  SELECT folder_hashed_id, folder_name FROM counted
  QUALIFY row_number() OVER (PARTITION BY folder_hashed_id ORDER BY load_date DESC, folder_name DESC NULLS LAST) = 1
), levels AS (
  SELECT 'section' AS level, folder_hashed_id AS folder, section AS part, * FROM counted
  UNION ALL SELECT 'folder', folder_hashed_id, NULL, * FROM counted
  UNION ALL SELECT 'library', NULL, NULL, * FROM counted
)
SELECT l.level, l.folder AS folder_hashed_id, any_value(CASE WHEN l.level <> 'library' THEN n.folder_name END) AS folder_name, l.part AS section,
       count(*) AS media_count, coalesce(sum(play_count), 0)::BIGINT AS play_count, coalesce(sum(visitors), 0)::BIGINT AS visitors,
       coalesce(sum(hours_watched), 0)::DOUBLE AS hours_watched, avg(play_rate) AS avg_play_rate, avg(engagement) AS avg_engagement
FROM levels l LEFT JOIN folder_names n ON n.folder_hashed_id IS NOT DISTINCT FROM l.folder
GROUP BY l.level, l.folder, l.part
