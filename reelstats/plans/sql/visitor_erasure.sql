, recs AS (
  SELECT media_id, endpoint, try_strptime(load_date, '%Y-%m-%d')::DATE AS load_date, unnest(recs) AS rec FROM pp_recs WHERE NOT failed
), times AS (
  SELECT media_id, endpoint, load_date, json_extract_string(rec, '$.visitor_key') AS visitor_key,
         list_max([try_cast(t AS TIMESTAMPTZ) FOR t IN json_extract_string(rec, ['$.created_at', '$.last_active_at', '$.received_at'])
                   IF regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')]) AS seen_at
  FROM recs
), erased AS (
  SELECT visitor_key AS gone FROM times WHERE visitor_key IS NOT NULL GROUP BY visitor_key HAVING max(seen_at) < TIMESTAMPTZ '2025-11-15 00:00:00+00'
)
SELECT media_id, endpoint, load_date, count(*) AS record_count, count(gone) AS erased_count, count(DISTINCT gone) AS erased_visitors
FROM times LEFT JOIN erased ON gone = visitor_key
GROUP BY media_id, endpoint, load_date
