, events AS (
  SELECT media_id, json_extract_string(rec, '$.visitor_key') AS visitor_key, try_cast(json_extract(rec, '$.percent_viewed') AS DOUBLE) AS viewed,
         lower(nullif(regexp_extract(trim(json_extract_string(rec, '$.embed_url')), '^([A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)', 3), '')) AS site
  FROM pp_records WHERE endpoint = 'events' AND json_extract_string(rec, '$.event_key') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(rec, '$.event_key') ORDER BY request_id DESC, page DESC, position DESC) = 1
)
SELECT media_id, site, count(*) AS event_count, count(DISTINCT visitor_key) AS visitor_count, avg(viewed) AS mean_percent_viewed,
       count(*) FILTER (WHERE viewed >= 0.25) AS reached_25, count(*) FILTER (WHERE viewed >= 0.5) AS reached_50,
       count(*) FILTER (WHERE viewed >= 0.75) AS reached_75
FROM events GROUP BY media_id, site
