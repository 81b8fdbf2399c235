, recs AS (
  SELECT media_id, try_strptime(e.load_date, '%Y-%m-%d')::DATE AS load_date, endpoint,
         CASE WHEN endpoint = 'visitors' THEN json_extract_string(rec, '$.visitor_key')
              WHEN endpoint = 'events' THEN json_extract_string(rec, '$.event_key') END AS record_key,
         CASE WHEN regexp_full_match(json_extract_string(rec, '$.received_at'),
                                     '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(json_extract_string(rec, '$.received_at') AS TIMESTAMPTZ) END AS received
  FROM pp_records JOIN (SELECT request_id, load_date FROM pp_ends) e USING (request_id)
)
SELECT media_id, load_date,
       count(DISTINCT CASE WHEN endpoint = 'visitors' THEN record_key END)::BIGINT AS visitors_seen,
       count(DISTINCT CASE WHEN endpoint = 'events' THEN record_key END)::BIGINT AS events_seen,
       min(CASE WHEN endpoint = 'events' THEN received END) AS first_event_at,
       max(CASE WHEN endpoint = 'events' THEN received END) AS last_event_at
FROM recs GROUP BY media_id, load_date
