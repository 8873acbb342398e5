-- Every row that the ad report can have, with what its settings choose from.
-- uses: sessions_mart_mapped, last_non_direct_purchases, touched_session_days
SELECT 'cost' AS kind, *
FROM (SELECT * RENAME (account_name AS account, campaign_name AS campaign, ad_group_name AS ad_group, ad_name AS ad)
    FROM ad_report)
UNION ALL BY NAME
SELECT 'session' AS kind, count_pageviews, purchase_count, landing_page AS url, session_source, session_medium,
    session_start_date AS date_day, sum_event_value_in_usd AS session_revenue,
    session_campaign AS campaign, session_ad_group AS ad_group, session_ad_name AS ad
FROM sessions_mart_mapped
UNION ALL BY NAME
SELECT 'purchase' AS kind, p.*, url
FROM last_non_direct_purchases p
JOIN touched_session_days USING (stream_id, user_pseudo_id, session_id, date_day)
