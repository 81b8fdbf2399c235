SELECT c.media_id, c.load_date, c.second_index, c.engagement_value,
       CASE WHEN z.engagement_value <> 0 THEN c.engagement_value::DOUBLE / z.engagement_value END AS retention,
       p.engagement_value - c.engagement_value AS dropoff
FROM curve_rows c
LEFT JOIN curve_rows z ON z.media_id = c.media_id AND z.load_date = c.load_date AND z.second_index = 0
LEFT JOIN curve_rows p ON p.media_id = c.media_id AND p.load_date = c.load_date AND p.second_index = c.second_index - 1
