SELECT DISTINCT load_date FROM engagement ORDER BY load_date
