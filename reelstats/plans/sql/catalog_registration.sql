SELECT 'media_analytics' AS database, t AS table_name, 'load_date' AS partition_column
FROM (VALUES ('bronze_media_stats'), ('silver_media_stats'), ('gold_fact_media_engagement'), ('dim_media'),
             ('gold_fact_engagement_curve'), ('gold_fact_media_daily_stats'), ('gold_dim_media_inventory')) v(t)
