, until AS (
  SELECT max(load_date) - 7 AS as_of FROM daily_rows
), known AS (
  SELECT media_id, stat_date, as_of - stat_date AS age, sqrt(greatest(play_count, 0)) AS plays FROM daily_rows, until WHERE load_date <= as_of
  QUALIFY row_number() OVER (PARTITION BY media_id, stat_date ORDER BY load_date DESC) = 1
), shares AS (
  SELECT isodow(stat_date) AS weekday, sum(plays) / sum(sum(plays)) OVER () AS share FROM known WHERE age BETWEEN 0 AND 13 GROUP BY ALL
), levels AS (
  SELECT media_id, sum(plays) FILTER (WHERE age BETWEEN 0 AND 6) AS level FROM known GROUP BY media_id
), days AS (
  SELECT media_id, level, as_of + n::INTEGER AS stat_date FROM levels, until, range(1, 8) AS r(n)
)
SELECT media_id, stat_date, coalesce((level * share) ** 2, 0) AS forecast_plays
FROM days LEFT JOIN shares ON weekday = isodow(stat_date)
