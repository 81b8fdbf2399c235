SELECT DISTINCT media_title FROM engagement WHERE media_title IS NOT NULL ORDER BY media_title
