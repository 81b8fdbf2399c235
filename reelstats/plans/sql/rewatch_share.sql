, sums AS (
  SELECT media_id, load_date, sum(engagement_value)::BIGINT AS watched_seconds,
         coalesce(sum(rewatch_value), 0)::BIGINT AS rewatched_seconds
  FROM curve_rows GROUP BY media_id, load_date
)
SELECT media_id, load_date, watched_seconds, rewatched_seconds,
       CASE WHEN watched_seconds <> 0 THEN rewatched_seconds::DOUBLE / watched_seconds END AS rewatch_share
FROM sums
