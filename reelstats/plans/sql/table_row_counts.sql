SELECT 'bronze_media_stats' AS table_name, (SELECT count(*) FROM stats_cur)::BIGINT AS row_count
UNION ALL SELECT 'silver_media_stats', (SELECT count(*) FROM stats_cur)::BIGINT
UNION ALL SELECT 'gold_fact_media_engagement', (SELECT count(*) FROM fact)::BIGINT
UNION ALL SELECT 'dim_media', (SELECT count(*) FROM dim)::BIGINT
UNION ALL SELECT 'gold_fact_engagement_curve', (SELECT count(*) FROM curve_rows)::BIGINT
UNION ALL SELECT 'gold_fact_media_daily_stats', (SELECT count(*) FROM daily_rows)::BIGINT
UNION ALL SELECT 'gold_dim_media_inventory', (SELECT count(*) FROM inventory_dim)::BIGINT
