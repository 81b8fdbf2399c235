SELECT * FROM engagement ORDER BY load_date DESC, media_id
