SELECT k_media AS media_id, id AS source_id, hashed_id, name AS media_title,
       stats.pageLoads AS page_loads, stats.visitors AS visitors,
       stats.percentOfVisitorsClickingPlay AS percent_visitors_clicking_play, stats.plays AS plays,
       stats.averagePercentWatched AS average_percent_watched, k_date AS load_date
FROM agg_cur
