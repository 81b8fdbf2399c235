SELECT visitor_key, min(least(created_at, received_at)) AS first_seen_at, max(greatest(created_at, last_active_at, received_at)) AS last_seen_at,
       arg_max(row(browser), row(coalesce(last_active_at, '0001-01-01'), request_id, page, position)) FILTER (WHERE endpoint = 'visitors')[1] AS browser,
       arg_max(row(platform), row(coalesce(last_active_at, '0001-01-01'), request_id, page, position)) FILTER (WHERE endpoint = 'visitors')[1] AS platform,
       count(DISTINCT media_id)::BIGINT AS media_count
FROM visitor_recs GROUP BY visitor_key
