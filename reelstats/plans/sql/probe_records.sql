SELECT request_id, media_id, endpoint, try_strptime(e.load_date, '%Y-%m-%d')::DATE AS load_date, page, position,
       CASE WHEN endpoint = 'visitors' THEN json_extract_string(rec, '$.visitor_key')
            WHEN endpoint = 'events' THEN json_extract_string(rec, '$.event_key') END AS record_key,
       CASE WHEN regexp_full_match(CASE WHEN endpoint = 'visitors' THEN json_extract_string(rec, '$.created_at')
                                        WHEN endpoint = 'events' THEN json_extract_string(rec, '$.received_at') END,
                                   '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
            THEN try_cast(CASE WHEN endpoint = 'visitors' THEN json_extract_string(rec, '$.created_at')
                               WHEN endpoint = 'events' THEN json_extract_string(rec, '$.received_at') END AS TIMESTAMPTZ)
       END AS record_time
FROM pp_records JOIN (SELECT request_id, load_date FROM pp_ends) e USING (request_id)
