SELECT load_date FROM landed_dates
WHERE load_date NOT IN (SELECT ck_day FROM ck_readable WHERE ck_day IS NOT NULL)
