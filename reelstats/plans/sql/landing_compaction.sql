SELECT 'stats_docs' AS dataset, k_date AS load_date, count(*)::BIGINT AS landings, count(DISTINCT k_media)::BIGINT AS documents,
       (count(*) - count(DISTINCT k_media))::BIGINT AS superseded,
       (SELECT min(k_ts) FROM stats_cur x WHERE x.k_date = l.k_date) AS earliest_current_at
FROM stats_k l WHERE k_date IS NOT NULL GROUP BY k_date
UNION ALL
SELECT 'metadata_docs' AS dataset, k_date AS load_date, count(*)::BIGINT AS landings, count(DISTINCT k_media)::BIGINT AS documents,
       (count(*) - count(DISTINCT k_media))::BIGINT AS superseded,
       (SELECT min(k_ts) FROM meta_cur x WHERE x.k_date = l.k_date) AS earliest_current_at
FROM meta_k l WHERE k_date IS NOT NULL GROUP BY k_date
UNION ALL
SELECT 'curve_docs' AS dataset, k_date AS load_date, count(*)::BIGINT AS landings, count(DISTINCT k_media)::BIGINT AS documents,
       (count(*) - count(DISTINCT k_media))::BIGINT AS superseded,
       (SELECT min(k_ts) FROM curve_cur x WHERE x.k_date = l.k_date) AS earliest_current_at
FROM curve_k l WHERE k_date IS NOT NULL GROUP BY k_date
UNION ALL
SELECT 'daily_docs' AS dataset, k_date AS load_date, count(*)::BIGINT AS landings, count(DISTINCT k_media)::BIGINT AS documents,
       (count(*) - count(DISTINCT k_media))::BIGINT AS superseded,
       (SELECT min(k_ts) FROM daily_cur x WHERE x.k_date = l.k_date) AS earliest_current_at
FROM daily_k l WHERE k_date IS NOT NULL GROUP BY k_date
UNION ALL
SELECT 'aggregate_docs' AS dataset, k_date AS load_date, count(*)::BIGINT AS landings, count(DISTINCT k_media)::BIGINT AS documents,
       (count(*) - count(DISTINCT k_media))::BIGINT AS superseded,
       (SELECT min(k_ts) FROM agg_cur x WHERE x.k_date = l.k_date) AS earliest_current_at
FROM agg_k l WHERE k_date IS NOT NULL GROUP BY k_date
