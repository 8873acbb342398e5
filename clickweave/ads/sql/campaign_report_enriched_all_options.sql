-- uses: platform_conversions_daily, sessions_mart_mapped, touched_session_days, url_hosts
WITH by_landing AS (
    SELECT session_start_date AS date_day, session_utm_id AS campaign_id,
        max(if(session_source = 'facebook', 'meta', session_source)) AS session_source,
        max(session_medium) AS session_medium,
        sum(purchase_count)::BIGINT AS session_conversions,
        sum(if(purchase_count > 0, sum_event_value_in_usd, 0)) AS session_revenue,
        count(*) AS sessions
    FROM sessions_mart_mapped
    ANTI JOIN url_hosts ON url = landing_page AND NOT kept
    GROUP BY ALL
), by_touch AS (
    SELECT date_day, campaign_id,
        sum(purchase_count)::BIGINT AS last_non_direct_conversions,
        sum(if(purchase_count > 0, value, 0)) AS last_non_direct_revenue
    FROM touched_session_days t
    ANTI JOIN url_hosts h ON h.url = t.url AND NOT kept
    GROUP BY ALL
)
SELECT date_day, campaign_id, regexp_replace(platform, 'facebook', 'meta', 'gi') AS platform,
    account_name AS account, campaign_name AS campaign, session_source, session_medium, clicks, impressions, spend,
    platform_conversions, platform_conversions_value,
    session_conversions, session_revenue, last_non_direct_conversions, last_non_direct_revenue, sessions
FROM campaign_report
NATURAL LEFT JOIN (SELECT *, id AS campaign_id FROM platform_conversions_daily WHERE level = 'campaign')
NATURAL LEFT JOIN by_landing
NATURAL LEFT JOIN by_touch
