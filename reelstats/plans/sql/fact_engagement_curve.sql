SELECT media_id, load_date, second_index, engagement, engagement_value, rewatch_value,
       sha256(media_id || '||' || strftime(load_date, '%Y-%m-%d') || '||' || second_index::VARCHAR) AS curve_surrogate_key
FROM curve_rows
