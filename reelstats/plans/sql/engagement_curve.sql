SELECT c.media_id, d.media_title, c.load_date, c.second_index, c.engagement, c.engagement_value, c.rewatch_value
FROM curve_rows c LEFT JOIN dim d ON d.media_id = c.media_id AND d.load_date = c.load_date
ORDER BY c.media_id, c.load_date, c.second_index
