, pending AS (
  SELECT load_date FROM landed_dates WHERE load_date NOT IN (SELECT ck_day FROM ck_readable WHERE ck_day IS NOT NULL)
)
SELECT p.load_date,
       (SELECT count(*) FROM fact f WHERE f.load_date = p.load_date)::BIGINT AS engagement_rows,
       (SELECT count(*) FROM dim d WHERE d.load_date = p.load_date)::BIGINT AS dim_rows,
       (SELECT count(*) FROM curve_rows c WHERE c.load_date = p.load_date)::BIGINT AS curve_rows,
       (SELECT count(*) FROM daily_rows r WHERE r.load_date = p.load_date)::BIGINT AS daily_rows,
       (SELECT count(*) FROM inventory_dim i WHERE i.load_date = p.load_date)::BIGINT AS inventory_rows
FROM pending p
