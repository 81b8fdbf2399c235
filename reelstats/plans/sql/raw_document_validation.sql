, landed AS (
  SELECT 'stats_docs' AS dataset, source_path, ingested_at_utc FROM stats_docs
  UNION ALL SELECT 'metadata_docs', source_path, ingested_at_utc FROM metadata_docs
  UNION ALL SELECT 'curve_docs', source_path, ingested_at_utc FROM curve_docs
  UNION ALL SELECT 'daily_docs', source_path, ingested_at_utc FROM daily_docs
  UNION ALL SELECT 'aggregate_docs', source_path, ingested_at_utc FROM aggregate_docs
)
SELECT dataset, source_path, ingested_at_utc, NULL::INTEGER AS position, source_path AS value,
       'bad_path' AS reason
FROM landed
WHERE NOT (regexp_full_match(source_path, 'raw/[^/]+/load_date=[^/]+/media_id=[^/]+/[^/]+')
           AND regexp_full_match(regexp_extract(source_path, 'load_date=([^/]*)', 1), '\d{4}-\d{2}-\d{2}')
           AND try_strptime(regexp_extract(source_path, 'load_date=([^/]*)', 1), '%Y-%m-%d') IS NOT NULL)
UNION ALL
SELECT 'daily_docs', source_path, ingested_at_utc, pos, r.date, 'bad_date'
FROM daily_elems
WHERE NOT coalesce(regexp_full_match(r.date, '\d{4}-\d{2}-\d{2}') AND try_strptime(r.date, '%Y-%m-%d') IS NOT NULL, false)
