SELECT media_id, CAST(body->>'play_count' AS BIGINT) AS play_count, CAST(body->>'visitors' AS BIGINT) AS visitors,
       CAST(body->>'duration' AS DOUBLE) AS duration, body->>'media_title' AS media_title,
       CAST(body->>'page_loads' AS BIGINT) AS page_loads, CAST(load_date AS DATE) AS load_date
FROM growing_docs
