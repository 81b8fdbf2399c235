SELECT media_title, coalesce(sum(visitors), 0)::BIGINT AS visitors
FROM selected GROUP BY media_title ORDER BY visitors DESC, media_title
