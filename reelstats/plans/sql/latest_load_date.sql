SELECT max(load_date) AS load_date FROM landed_dates
