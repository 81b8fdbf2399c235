, seen AS (
  SELECT k_media AS media_id, k_date AS load_date, 'stats' AS kind FROM stats_k WHERE k_date IS NOT NULL
  UNION SELECT k_media, k_date, 'metadata' FROM meta_k WHERE k_date IS NOT NULL
  UNION SELECT k_media, k_date, 'curve' FROM curve_k WHERE k_date IS NOT NULL
  UNION SELECT k_media, k_date, 'daily' FROM daily_k WHERE k_date IS NOT NULL
  UNION SELECT k_media, k_date, 'aggregated' FROM agg_k WHERE k_date IS NOT NULL
  UNION SELECT media_id, load_date, 'inventory' FROM inventory_dim
), days AS (
  SELECT media_id, unnest(range(min(load_date), max(load_date) + 1, INTERVAL 1 DAY))::DATE AS load_date FROM seen GROUP BY media_id
)
SELECT d.media_id, d.load_date, count(*) FILTER (kind = 'stats') > 0 AS has_stats, count(*) FILTER (kind = 'metadata') > 0 AS has_metadata,
       count(*) FILTER (kind = 'curve') > 0 AS has_curve, count(*) FILTER (kind = 'daily') > 0 AS has_daily,
       count(*) FILTER (kind = 'aggregated') > 0 AS has_aggregated, count(*) FILTER (kind = 'inventory') > 0 AS has_inventory
FROM days d LEFT JOIN seen s ON s.media_id = d.media_id AND s.load_date = d.load_date
GROUP BY d.media_id, d.load_date HAVING count(kind) < 6
