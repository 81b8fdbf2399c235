-- Shared definitions. A landed path is raw/<dataset>/load_date=<D>/media_id=<M>/<file>;
-- its media id and load date key the document. Instants carry an explicit offset.
stats_k AS (
  SELECT *, regexp_extract(source_path, 'media_id=([^/]*)', 1) AS k_media,
         CASE WHEN regexp_full_match(regexp_extract(source_path, 'load_date=([^/]*)', 1), '\d{4}-\d{2}-\d{2}')
              THEN try_strptime(regexp_extract(source_path, 'load_date=([^/]*)', 1), '%Y-%m-%d')::DATE END AS k_date,
         CASE WHEN regexp_full_match(ingested_at_utc, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(ingested_at_utc AS TIMESTAMPTZ) END AS k_ts
  FROM stats_docs
  WHERE regexp_full_match(source_path, 'raw/[^/]+/load_date=[^/]+/media_id=[^/]+/[^/]+')
),
stats_cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY k_media, k_date
                                 ORDER BY k_ts DESC NULLS LAST, play_count DESC NULLS LAST, visitors DESC NULLS LAST,
                                          ingested_at_utc DESC NULLS LAST, play_rate DESC NULLS LAST, engagement DESC NULLS LAST, hours_watched DESC NULLS LAST) AS k_rn
    FROM stats_k WHERE k_date IS NOT NULL) WHERE k_rn = 1
),
meta_k AS (
  SELECT *, regexp_extract(source_path, 'media_id=([^/]*)', 1) AS k_media,
         CASE WHEN regexp_full_match(regexp_extract(source_path, 'load_date=([^/]*)', 1), '\d{4}-\d{2}-\d{2}')
              THEN try_strptime(regexp_extract(source_path, 'load_date=([^/]*)', 1), '%Y-%m-%d')::DATE END AS k_date,
         CASE WHEN regexp_full_match(ingested_at_utc, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(ingested_at_utc AS TIMESTAMPTZ) END AS k_ts
  FROM metadata_docs
  WHERE regexp_full_match(source_path, 'raw/[^/]+/load_date=[^/]+/media_id=[^/]+/[^/]+')
),
meta_cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY k_media, k_date ORDER BY k_ts DESC NULLS LAST,
                                 ingested_at_utc DESC NULLS LAST, updated DESC NULLS LAST, name DESC NULLS LAST, id DESC NULLS LAST, hashed_id DESC NULLS LAST, duration DESC NULLS LAST, created DESC NULLS LAST, status DESC NULLS LAST, type DESC NULLS LAST) AS k_rn
    FROM meta_k WHERE k_date IS NOT NULL) WHERE k_rn = 1
),
curve_k AS (
  SELECT *, regexp_extract(source_path, 'media_id=([^/]*)', 1) AS k_media,
         CASE WHEN regexp_full_match(regexp_extract(source_path, 'load_date=([^/]*)', 1), '\d{4}-\d{2}-\d{2}')
              THEN try_strptime(regexp_extract(source_path, 'load_date=([^/]*)', 1), '%Y-%m-%d')::DATE END AS k_date,
         CASE WHEN regexp_full_match(ingested_at_utc, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(ingested_at_utc AS TIMESTAMPTZ) END AS k_ts
  FROM curve_docs
  WHERE regexp_full_match(source_path, 'raw/[^/]+/load_date=[^/]+/media_id=[^/]+/[^/]+')
),
curve_cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY k_media, k_date ORDER BY k_ts DESC NULLS LAST,
                                 ingested_at_utc DESC NULLS LAST, engagement DESC NULLS LAST, engagement_data DESC NULLS LAST, rewatch_data DESC NULLS LAST) AS k_rn
    FROM curve_k WHERE k_date IS NOT NULL) WHERE k_rn = 1
),
daily_k AS (
  SELECT *, regexp_extract(source_path, 'media_id=([^/]*)', 1) AS k_media,
         CASE WHEN regexp_full_match(regexp_extract(source_path, 'load_date=([^/]*)', 1), '\d{4}-\d{2}-\d{2}')
              THEN try_strptime(regexp_extract(source_path, 'load_date=([^/]*)', 1), '%Y-%m-%d')::DATE END AS k_date,
         CASE WHEN regexp_full_match(ingested_at_utc, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(ingested_at_utc AS TIMESTAMPTZ) END AS k_ts
  FROM daily_docs
  WHERE regexp_full_match(source_path, 'raw/[^/]+/load_date=[^/]+/media_id=[^/]+/[^/]+')
),
daily_cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY k_media, k_date ORDER BY k_ts DESC NULLS LAST,
                                 ingested_at_utc DESC NULLS LAST, records DESC NULLS LAST) AS k_rn
    FROM daily_k WHERE k_date IS NOT NULL) WHERE k_rn = 1
),
agg_k AS (
  SELECT *, regexp_extract(source_path, 'media_id=([^/]*)', 1) AS k_media,
         CASE WHEN regexp_full_match(regexp_extract(source_path, 'load_date=([^/]*)', 1), '\d{4}-\d{2}-\d{2}')
              THEN try_strptime(regexp_extract(source_path, 'load_date=([^/]*)', 1), '%Y-%m-%d')::DATE END AS k_date,
         CASE WHEN regexp_full_match(ingested_at_utc, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(ingested_at_utc AS TIMESTAMPTZ) END AS k_ts
  FROM aggregate_docs
  WHERE regexp_full_match(source_path, 'raw/[^/]+/load_date=[^/]+/media_id=[^/]+/[^/]+')
),
agg_cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY k_media, k_date ORDER BY k_ts DESC NULLS LAST,
                                 ingested_at_utc DESC NULLS LAST, stats DESC NULLS LAST, id DESC NULLS LAST, hashed_id DESC NULLS LAST, name DESC NULLS LAST) AS k_rn
    FROM agg_k WHERE k_date IS NOT NULL) WHERE k_rn = 1
),
fact AS (
  SELECT k_media AS media_id, play_count, play_rate, engagement, hours_watched, visitors,
         k_date AS load_date, k_date AS engagement_date,
         sha256(k_media || '||' || strftime(k_date, '%Y-%m-%d')) AS surrogate_key
  FROM stats_cur
),
dim AS (
  SELECT k_media AS media_id, hashed_id, id AS source_id, name AS media_title, duration,
         CASE WHEN regexp_full_match(created, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(created AS TIMESTAMPTZ) END AS created_at,
         CASE WHEN regexp_full_match(updated, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(updated AS TIMESTAMPTZ) END AS updated_at,
         status, type AS media_type, k_date AS load_date,
         sha256(concat_ws('||', k_media, hashed_id)) AS media_surrogate_key
  FROM meta_cur
),
engagement AS (
  SELECT f.media_id, d.media_title, d.duration, d.status, d.media_type, f.play_count, f.play_rate,
         f.engagement, f.hours_watched, f.visitors, f.load_date, f.engagement_date, f.surrogate_key
  FROM fact f LEFT JOIN dim d ON d.media_id = f.media_id AND d.load_date = f.load_date
),
selected AS (
  SELECT * FROM engagement WHERE media_title IS NOT NULL
),
newest_selected AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY load_date DESC) AS n_rn
                 FROM selected) WHERE n_rn = 1
),
curve_rows AS (
  SELECT k_media AS media_id, k_date AS load_date, (i - 1)::INTEGER AS second_index, engagement,
         engagement_data[i] AS engagement_value,
         CASE WHEN i <= coalesce(len(rewatch_data), 0) THEN rewatch_data[i] END AS rewatch_value
  FROM curve_cur, LATERAL (SELECT unnest(range(1, coalesce(len(engagement_data), 0) + 1)) AS i)
),
daily_elems AS (
  SELECT k_media AS media_id, k_date AS load_date, source_path, ingested_at_utc,
         (i - 1)::INTEGER AS pos, records[i] AS r
  FROM daily_cur, LATERAL (SELECT unnest(range(1, coalesce(len(records), 0) + 1)) AS i)
),
daily_rows AS (
  SELECT media_id, load_date, stat_date, r.load_count AS load_count, r.play_count AS play_count,
         r.hours_watched AS hours_watched
  FROM (SELECT *, row_number() OVER (PARTITION BY media_id, load_date, stat_date ORDER BY pos DESC) AS d_rn
        FROM (SELECT *, CASE WHEN regexp_full_match(r.date, '\d{4}-\d{2}-\d{2}')
                             THEN try_strptime(r.date, '%Y-%m-%d')::DATE END AS stat_date
              FROM daily_elems) WHERE stat_date IS NOT NULL)
  WHERE d_rn = 1
),
lp_parsed AS (
  SELECT *, (status <> 200 OR NOT coalesce(json_valid(body), false)) AS failed FROM listing_pages
),
lp_recs AS (
  SELECT *, CASE WHEN failed THEN NULL
    WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
    WHEN json_type(body) = 'OBJECT' THEN CASE
      WHEN json_type(body, '$.data') = 'ARRAY' AND json_array_length(body, '$.data') > 0 THEN json_extract(body, '$.data[*]')
      WHEN json_type(body, '$.items') = 'ARRAY' AND json_array_length(body, '$.items') > 0 THEN json_extract(body, '$.items[*]')
      WHEN json_type(body, '$.results') = 'ARRAY' AND json_array_length(body, '$.results') > 0 THEN json_extract(body, '$.results[*]')
      WHEN json_type(body, '$.medias') = 'ARRAY' AND json_array_length(body, '$.medias') > 0 THEN json_extract(body, '$.medias[*]')
      ELSE []::JSON[] END
    ELSE []::JSON[] END AS recs
  FROM lp_parsed
),
lp_pages AS (
  SELECT *, coalesce(len(recs), 0) AS n FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, page ORDER BY response_id) AS p_rn,
           min(fetched_at) OVER (PARTITION BY request_id) AS first_fetch
    FROM lp_recs) WHERE p_rn = 1
),
lp_ends AS (
  SELECT request_id, any_value(project_id) AS project_id, any_value(load_date) AS load_date,
         min(first_fetch) AS fetched_at,
         coalesce(least(min(page) FILTER (WHERE failed), min(page) FILTER (WHERE NOT failed AND n < per_page)),
                  max(page)) AS end_page,
         min(page) FILTER (WHERE failed) AS first_failed
  FROM lp_pages GROUP BY request_id
),
lp_read AS (
  SELECT p.*, e.end_page, coalesce(e.first_failed = e.end_page, false) AS end_failed
  FROM lp_pages p JOIN lp_ends e USING (request_id) WHERE p.page <= e.end_page
),
lp_summary AS (
  SELECT e.request_id, e.project_id, try_strptime(e.load_date, '%Y-%m-%d')::DATE AS load_date, e.fetched_at,
         count(r.page)::INTEGER AS pages_read,
         NOT coalesce(e.first_failed = e.end_page, false) AS ok,
         CASE WHEN NOT coalesce(e.first_failed = e.end_page, false) THEN coalesce(sum(r.n), 0)::BIGINT END AS record_count
  FROM lp_ends e LEFT JOIN lp_read r USING (request_id)
  GROUP BY e.request_id, e.project_id, e.load_date, e.fetched_at, e.first_failed, e.end_page
),
lp_records AS (
  SELECT request_id, page, (j - 1)::INTEGER AS position, recs[j] AS rec
  FROM lp_read, LATERAL (SELECT unnest(range(1, n + 1)) AS j)
  WHERE NOT end_failed
),
pp_parsed AS (
  SELECT *, (status <> 200 OR NOT coalesce(json_valid(body), false)) AS failed FROM probe_pages
),
pp_recs AS (
  SELECT *, CASE WHEN failed THEN NULL
    WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
    WHEN json_type(body) = 'OBJECT' THEN CASE
      WHEN json_type(body, '$.data') = 'ARRAY' AND json_array_length(body, '$.data') > 0 THEN json_extract(body, '$.data[*]')
      WHEN json_type(body, '$.items') = 'ARRAY' AND json_array_length(body, '$.items') > 0 THEN json_extract(body, '$.items[*]')
      WHEN json_type(body, '$.visitors') = 'ARRAY' AND json_array_length(body, '$.visitors') > 0 THEN json_extract(body, '$.visitors[*]')
      WHEN json_type(body, '$.events') = 'ARRAY' AND json_array_length(body, '$.events') > 0 THEN json_extract(body, '$.events[*]')
      ELSE []::JSON[] END
    ELSE []::JSON[] END AS recs
  FROM pp_parsed
),
pp_pages AS (
  SELECT *, coalesce(len(recs), 0) AS n FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, page ORDER BY response_id) AS p_rn
    FROM pp_recs) WHERE p_rn = 1
),
pp_ends AS (
  SELECT request_id, any_value(media_id) AS media_id, any_value(endpoint) AS endpoint,
         any_value(load_date) AS load_date,
         coalesce(least(min(page) FILTER (WHERE failed), min(page) FILTER (WHERE NOT failed AND n < 100)),
                  max(page)) AS end_page,
         min(page) FILTER (WHERE failed) AS first_failed,
         arg_min(body, page) FILTER (WHERE failed) AS first_failed_body
  FROM pp_pages GROUP BY request_id
),
pp_read AS (
  SELECT p.*, e.end_page, coalesce(e.first_failed = e.end_page, false) AS end_failed
  FROM pp_pages p JOIN pp_ends e USING (request_id) WHERE p.page <= e.end_page
),
pp_records AS (
  SELECT request_id, media_id, endpoint, page, (j - 1)::INTEGER AS position, recs[j] AS rec
  FROM pp_read, LATERAL (SELECT unnest(range(1, n + 1)) AS j)
  WHERE NOT end_failed
),
visitor_recs AS (
  SELECT r.media_id, r.endpoint, r.request_id, r.page, r.position, try_strptime(e.load_date, '%Y-%m-%d')::DATE AS load_date,
         json_extract_string(rec, '$.visitor_key') AS visitor_key,
         CASE WHEN endpoint = 'visitors' AND regexp_full_match(json_extract_string(rec, '$.created_at'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(json_extract_string(rec, '$.created_at') AS TIMESTAMPTZ) END AS created_at,
         CASE WHEN endpoint = 'visitors' AND regexp_full_match(json_extract_string(rec, '$.last_active_at'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(json_extract_string(rec, '$.last_active_at') AS TIMESTAMPTZ) END AS last_active_at,
         CASE WHEN endpoint = 'events' AND regexp_full_match(json_extract_string(rec, '$.received_at'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(json_extract_string(rec, '$.received_at') AS TIMESTAMPTZ) END AS received_at,
         try_cast(json_extract(rec, '$.load_count') AS BIGINT) AS load_count,
         try_cast(json_extract(rec, '$.play_count') AS BIGINT) AS play_count,
         json_extract_string(rec, '$.user_agent_details.browser') AS browser,
         json_extract_string(rec, '$.user_agent_details.platform') AS platform,
         CASE WHEN endpoint = 'events' THEN json_extract_string(rec, '$.event_key') END AS event_key,
         CASE WHEN endpoint = 'events' THEN try_cast(json_extract(rec, '$.percent_viewed') AS DOUBLE) END AS percent_viewed
  FROM pp_records r JOIN (SELECT request_id, load_date FROM pp_ends) e USING (request_id)
  WHERE endpoint IN ('visitors', 'events') AND json_extract_string(rec, '$.visitor_key') IS NOT NULL
),
ck_readable AS (
  SELECT run_id,
         try_cast(last_successful_run_utc AS TIMESTAMPTZ) AS ck_at,
         CASE WHEN regexp_full_match(last_load_date, '\d{4}-\d{2}-\d{2}')
              THEN try_strptime(last_load_date, '%Y-%m-%d')::DATE END AS ck_day,
         last_load_date
  FROM run_checkpoints
  WHERE regexp_full_match(last_successful_run_utc, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
    AND try_cast(last_successful_run_utc AS TIMESTAMPTZ) IS NOT NULL
    AND (last_load_date IS NULL OR (regexp_full_match(last_load_date, '\d{4}-\d{2}-\d{2}')
                                    AND try_strptime(last_load_date, '%Y-%m-%d') IS NOT NULL))
),
landed_dates AS (
  SELECT DISTINCT try_strptime(regexp_extract(source_path, 'load_date=([^/]*)', 1), '%Y-%m-%d')::DATE AS load_date
  FROM stats_docs
  WHERE regexp_full_match(regexp_extract(source_path, 'load_date=([^/]*)', 1), '\d{4}-\d{2}-\d{2}')
    AND try_strptime(regexp_extract(source_path, 'load_date=([^/]*)', 1), '%Y-%m-%d') IS NOT NULL
),
inv_landed AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY project_id, load_date
                                              ORDER BY fetched_at DESC, request_id DESC) AS i_rn
                 FROM lp_summary WHERE ok) WHERE i_rn = 1
),
inv_rows AS (
  SELECT * FROM (
    SELECT r.*, l.load_date, l.fetched_at, json_extract_string(r.rec, '$.hashed_id') AS media_id,
           row_number() OVER (PARTITION BY json_extract_string(r.rec, '$.hashed_id'), l.load_date
                              ORDER BY l.fetched_at DESC, r.request_id DESC, r.page DESC, r.position DESC) AS m_rn
    FROM lp_records r JOIN inv_landed l USING (request_id)
    WHERE json_extract_string(r.rec, '$.hashed_id') IS NOT NULL) WHERE m_rn = 1
),
inventory_dim AS (
  SELECT try_cast(json_extract(rec, '$.id') AS BIGINT) AS source_id, media_id,
         json_extract_string(rec, '$.name') AS media_title,
         try_cast(json_extract(rec, '$.duration') AS DOUBLE) AS duration,
         CASE WHEN regexp_full_match(json_extract_string(rec, '$.created'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(json_extract_string(rec, '$.created') AS TIMESTAMPTZ) END AS created_at,
         CASE WHEN regexp_full_match(json_extract_string(rec, '$.updated'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(json_extract_string(rec, '$.updated') AS TIMESTAMPTZ) END AS updated_at,
         json_extract_string(rec, '$.status') AS status, json_extract_string(rec, '$.type') AS media_type,
         try_cast(json_extract(rec, '$.archived') AS BOOLEAN) AS archived,
         json_extract_string(rec, '$.folder.name') AS folder_name,
         json_extract_string(rec, '$.folder.hashed_id') AS folder_hashed_id,
         json_extract_string(rec, '$.section') AS section,
         json_extract_string(rec, '$.thumbnail.url') AS thumbnail_url,
         load_date
  FROM inv_rows
)
