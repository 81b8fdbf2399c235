SELECT l.project_id, l.load_date, l.request_id, l.fetched_at AS ingested_at_utc, l.record_count,
       coalesce((SELECT list(json_extract_string(r.rec, '$.hashed_id') ORDER BY r.page, r.position)
                 FROM lp_records r WHERE r.request_id = l.request_id), []::VARCHAR[]) AS media_ids
FROM inv_landed l
