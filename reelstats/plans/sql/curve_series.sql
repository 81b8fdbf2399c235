SELECT d.media_title, c.media_id, c.load_date, c.second_index, c.engagement_value, c.rewatch_value
FROM curve_rows c JOIN dim d ON d.media_id = c.media_id AND d.load_date = c.load_date
WHERE d.media_title IN (SELECT media_title FROM engagement WHERE media_title IS NOT NULL)
  AND c.load_date IN (SELECT load_date FROM engagement)
