, snaps AS (
  SELECT project_id, load_date, lag(load_date) OVER (PARTITION BY project_id ORDER BY load_date) AS previous FROM inv_landed
), listed AS (
  SELECT l.project_id, l.load_date, json_extract_string(r.rec, '$.hashed_id') AS media_id, r.rec,
         row_number() OVER (PARTITION BY l.project_id, l.load_date, json_extract_string(r.rec, '$.hashed_id')
                            ORDER BY r.page DESC, r.position DESC) AS c_rn
  FROM lp_records r JOIN inv_landed l USING (request_id) WHERE json_extract_string(r.rec, '$.hashed_id') IS NOT NULL
), one AS (
  SELECT * FROM listed WHERE c_rn = 1
), pairs AS (
  SELECT coalesce(n.project_id, o.project_id) AS project_id, coalesce(n.media_id, o.media_id) AS media_id,
         coalesce(n.load_date, o.load_date) AS load_date, coalesce(n.previous, o.previous) AS previous_load_date, o.rec AS old, n.rec AS new
  FROM (SELECT one.*, s.previous FROM one JOIN snaps s USING (project_id, load_date) WHERE s.previous IS NOT NULL) n
  FULL JOIN (SELECT one.project_id, one.media_id, one.rec, s.load_date, s.previous
             FROM one JOIN snaps s ON s.project_id = one.project_id AND s.previous = one.load_date) o
    ON n.project_id = o.project_id AND n.load_date = o.load_date AND n.media_id = o.media_id
), attrs(attribute, path) AS (
  VALUES ('name', '$.name'), ('status', '$.status'), ('archived', '$.archived'), ('section', '$.section'), ('folder', '$.folder.name')
)
SELECT project_id, load_date, previous_load_date, media_id, attribute,
       json_extract_string(old, path) AS old_value, json_extract_string(new, path) AS new_value
FROM pairs, attrs
WHERE old IS NOT NULL AND new IS NOT NULL AND json_extract_string(old, path) IS DISTINCT FROM json_extract_string(new, path)
UNION ALL
SELECT project_id, load_date, previous_load_date, media_id, 'listed', (old IS NOT NULL)::VARCHAR, (new IS NOT NULL)::VARCHAR
FROM pairs WHERE old IS NULL OR new IS NULL
