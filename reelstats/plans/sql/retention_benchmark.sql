, newest AS (
  SELECT c.* FROM curve_rows c
  JOIN (SELECT media_id, max(load_date) AS load_date FROM curve_rows GROUP BY media_id) USING (media_id, load_date)
), media AS (
  SELECT media_id, count(*) AS n, max(engagement_value) FILTER (WHERE second_index = 0) AS start FROM newest GROUP BY media_id
)
SELECT p.percent::INTEGER AS percent, count(*)::BIGINT AS media_count, avg(c.engagement_value / m.start) AS mean_retention,
       median(c.engagement_value / m.start) AS median_retention
FROM range(100) p(percent), media m JOIN newest c USING (media_id)
WHERE m.start <> 0 AND c.second_index = (p.percent * m.n) // 100 AND c.engagement_value IS NOT NULL
GROUP BY p.percent
