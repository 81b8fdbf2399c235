SELECT a.load_date, a.media_id, a.dataset, coalesce(r.status, 404) AS status, r.body
FROM (SELECT load_date, media_id, unnest(['media_stats', 'media_metadata', 'media_engagement_curve',
                                          'media_daily_stats', 'media_aggregated_stats']) AS dataset
      FROM inventory_dim
      WHERE CAST(load_date AS VARCHAR) IN (SELECT load_date FROM media_responses)) a
LEFT JOIN (SELECT * FROM media_responses
           QUALIFY row_number() OVER (PARTITION BY load_date, media_id, dataset
                                      ORDER BY fetched_at DESC, response_id DESC) = 1) r
  ON r.load_date = CAST(a.load_date AS VARCHAR) AND r.media_id = a.media_id AND r.dataset = a.dataset
