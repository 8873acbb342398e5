-- uses: staged_events, session_facts, session_dim, session_facts_daily, session_dim_daily, last_non_direct_daily
-- uses: ad_name_mappings, sessions_mart_mapped, ad_report_enriched, campaign_report_enriched
SELECT 'staged_events' AS table_name, count(*) AS row_count FROM staged_events
UNION ALL SELECT 'session_facts', count(*) FROM session_facts
UNION ALL SELECT 'session_dim', count(*) FROM session_dim
UNION ALL SELECT 'session_facts_daily', count(*) FROM session_facts_daily
UNION ALL SELECT 'session_dim_daily', count(*) FROM session_dim_daily
UNION ALL SELECT 'last_non_direct_daily', count(*) FROM last_non_direct_daily
UNION ALL SELECT 'ad_name_mappings', count(*) FROM ad_name_mappings
UNION ALL SELECT 'sessions_mart_mapped', count(*) FROM sessions_mart_mapped
UNION ALL SELECT 'ad_report_enriched', count(*) FROM ad_report_enriched
UNION ALL SELECT 'campaign_report_enriched', count(*) FROM campaign_report_enriched
