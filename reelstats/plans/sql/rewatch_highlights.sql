, seconds AS (
  SELECT media_id, load_date, second_index AS s, coalesce(rewatch_value, 0)::HUGEINT AS v FROM curve_rows
  QUALIFY load_date = max(load_date) OVER (PARTITION BY media_id)
), scaled AS (
  SELECT *, v * count(*) OVER m - sum(v) OVER m AS excess, sum(v) OVER m AS total FROM seconds WINDOW m AS (PARTITION BY media_id)
), sums AS (
  SELECT *, sum(excess) OVER w AS upto, sum(v) OVER w AS v_upto, sum(excess) OVER w - excess AS before, sum(v) OVER w - v AS v_before
  FROM scaled WINDOW w AS (PARTITION BY media_id ORDER BY s)
), ends AS (  -- for each end the start with the smallest sum before it, the earliest of equal ones
  SELECT *, min(row(before, s, v_before)) OVER (PARTITION BY media_id ORDER BY s) AS start FROM sums
)
SELECT media_id, load_date, start[2]::INTEGER AS start_second, s AS end_second, (v_upto - start[3])::BIGINT AS rewatches,
       (v_upto - start[3])::DOUBLE / nullif(total, 0)::DOUBLE AS rewatch_fraction
FROM ends WHERE upto - start[1] > 0
QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY upto - start[1] DESC, start[2], s) = 1
