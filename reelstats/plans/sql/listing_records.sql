SELECT request_id, page, position, json_extract_string(rec, '$.hashed_id') AS media_id,
       try_cast(json_extract(rec, '$.id') AS BIGINT) AS source_id, json_extract_string(rec, '$.name') AS media_title
FROM lp_records
