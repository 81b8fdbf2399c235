SELECT media_id, load_date, visitor_key,
       arg_max(row(load_count), row(coalesce(last_active_at, '0001-01-01'), request_id, page, position)) FILTER (WHERE endpoint = 'visitors')[1] AS load_count,
       arg_max(row(play_count), row(coalesce(last_active_at, '0001-01-01'), request_id, page, position)) FILTER (WHERE endpoint = 'visitors')[1] AS play_count,
       count(DISTINCT event_key)::BIGINT AS event_count, max(percent_viewed) AS max_percent_viewed, max(received_at) AS last_event_at
FROM visitor_recs GROUP BY media_id, load_date, visitor_key
