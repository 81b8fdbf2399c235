SELECT d.media_id, d.load_date, m.k_ts AS ingested_at_utc, d.source_id AS id, d.hashed_id,
       d.media_title AS name, d.duration, d.created_at AS created, d.updated_at AS updated, d.status,
       d.media_type AS type
FROM dim d JOIN meta_cur m ON m.k_media = d.media_id AND m.k_date = d.load_date
