SELECT 'listing' AS source, response_id, request_id, NULL::VARCHAR AS media_id, 'medias' AS endpoint,
       try_strptime(load_date, '%Y-%m-%d')::DATE AS load_date, status,
       CASE WHEN status <> 200 THEN 'status' ELSE 'bad_json' END AS reason, body AS error
FROM listing_pages WHERE status <> 200 OR NOT coalesce(json_valid(body), false)
UNION ALL
SELECT 'probe', response_id, request_id, media_id, endpoint, try_strptime(load_date, '%Y-%m-%d')::DATE, status,
       CASE WHEN status <> 200 THEN 'status' ELSE 'bad_json' END, body
FROM probe_pages WHERE status <> 200 OR NOT coalesce(json_valid(body), false)
