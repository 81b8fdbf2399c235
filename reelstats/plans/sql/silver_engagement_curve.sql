SELECT media_id, load_date, second_index, engagement, engagement_value, rewatch_value FROM curve_rows
