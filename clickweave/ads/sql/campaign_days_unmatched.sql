-- uses: sessions_mart
WITH paid AS (
    SELECT date_day, campaign_id, coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(spend), 0) AS spend
    FROM campaign_report
    WHERE campaign_id <> ''
    GROUP BY ALL
), site AS (
    SELECT session_start_date AS date_day, session_utm_id AS campaign_id, count(*) AS sessions,
        sum(purchase_count)::BIGINT AS purchases, coalesce(sum(sum_event_value_in_usd), 0) AS revenue
    FROM sessions_mart
    WHERE session_utm_id <> ''
    GROUP BY ALL
)
SELECT date_day, campaign_id, if(sessions IS NULL, 'paid_only', 'site_only') AS side,
    campaign_id IN (SELECT campaign_id FROM paid) AS known_campaign, clicks, spend, sessions, purchases, revenue
FROM paid
FULL JOIN site USING (date_day, campaign_id)
WHERE clicks IS NULL OR sessions IS NULL
