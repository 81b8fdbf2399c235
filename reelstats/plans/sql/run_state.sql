, best AS (SELECT ck_at, ck_day FROM ck_readable ORDER BY ck_at DESC, run_id DESC LIMIT 1)
SELECT coalesce((SELECT ck_at FROM best), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS last_successful_run_utc,
       (SELECT ck_day FROM best) AS last_load_date
