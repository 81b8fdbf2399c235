, keyed AS (
  SELECT request_id, page, position,
         CASE WHEN endpoint = 'visitors' THEN json_extract_string(rec, '$.visitor_key')
              WHEN endpoint = 'events' THEN json_extract_string(rec, '$.event_key') END AS k
  FROM pp_records
), firsts AS (
  SELECT request_id, list(k ORDER BY page, position) AS ks, count(*) AS n FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY page, position) AS f_rn FROM keyed)
  WHERE f_rn <= 500 GROUP BY request_id
), totals AS (
  SELECT request_id, sum(n)::BIGINT AS total FROM pp_read GROUP BY request_id
)
SELECT e.request_id, e.media_id, e.endpoint, try_strptime(e.load_date, '%Y-%m-%d')::DATE AS load_date,
       CASE WHEN coalesce(e.first_failed = e.end_page, false) THEN 'failed' ELSE 'success' END AS status,
       CASE WHEN NOT coalesce(e.first_failed = e.end_page, false) THEN coalesce(t.total, 0) END AS record_count,
       CASE WHEN NOT coalesce(e.first_failed = e.end_page, false) THEN coalesce(f.ks, []::VARCHAR[]) END AS first_keys,
       CASE WHEN coalesce(e.first_failed = e.end_page, false) THEN e.first_failed_body END AS error
FROM pp_ends e LEFT JOIN totals t USING (request_id) LEFT JOIN firsts f USING (request_id)
