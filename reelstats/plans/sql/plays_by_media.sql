SELECT media_title, coalesce(sum(play_count), 0)::BIGINT AS play_count
FROM selected GROUP BY media_title ORDER BY play_count DESC, media_title
