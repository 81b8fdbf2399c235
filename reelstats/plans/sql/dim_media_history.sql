, marked AS (
  SELECT *, coalesce(row(media_title, duration, status, media_type) IS DISTINCT FROM
                     lag(row(media_title, duration, status, media_type)) OVER (PARTITION BY media_id ORDER BY load_date), true)::INTEGER AS starts
  FROM dim
), versions AS (
  SELECT *, sum(starts) OVER (PARTITION BY media_id ORDER BY load_date) AS version FROM marked
), ranges AS (
  SELECT media_id, version, min(load_date) AS valid_from, min_by(row(media_title, duration, status, media_type), load_date) AS a,
         count(*)::BIGINT AS snapshot_count
  FROM versions GROUP BY media_id, version
)
SELECT media_id, valid_from, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current,
       a[1] AS media_title, a[2] AS duration, a[3] AS status, a[4] AS media_type, snapshot_count
FROM ranges WINDOW w AS (PARTITION BY media_id ORDER BY valid_from)
