SELECT request_id, project_id, load_date, fetched_at, pages_read, ok, record_count FROM lp_summary
