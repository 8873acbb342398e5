-- uses: platform_totals, campaign_session_rollup, campaign_last_non_direct_rollup
SELECT date_day, campaign_id, regexp_replace(platform, 'facebook', 'meta', 'gi') AS platform,
    account_name AS account, campaign_name AS campaign, session_source, session_medium, clicks, impressions, spend,
    conversions AS platform_conversions, value AS platform_conversions_value,
    session_conversions, session_revenue, last_non_direct_conversions, last_non_direct_revenue, sessions
FROM campaign_report
NATURAL LEFT JOIN (SELECT *, id AS campaign_id FROM platform_totals WHERE level = 'campaign' AND rank = 1)
NATURAL LEFT JOIN campaign_session_rollup
NATURAL LEFT JOIN campaign_last_non_direct_rollup
