-- uses: campaign_last_non_direct_rollup
WITH days AS (
    SELECT date_day, date_trunc('week', date_day)::DATE AS week_start, campaign_id,
        regexp_replace(platform, 'facebook', 'meta', 'gi') AS platform,
        sum(clicks) AS clicks, sum(impressions) AS impressions, sum(spend) AS spend
    FROM campaign_report
    WHERE campaign_id IS NOT NULL
    GROUP BY ALL
), weeks AS (
    SELECT week_start,
        CASE WHEN platform IS NULL THEN 'all' WHEN campaign_id IS NULL THEN 'platform' ELSE 'campaign' END AS level,
        platform, campaign_id,
        coalesce(sum(clicks), 0)::BIGINT AS clicks,
        coalesce(sum(impressions), 0)::BIGINT AS impressions,
        coalesce(sum(spend), 0) AS spend,
        coalesce(sum(last_non_direct_conversions), 0)::BIGINT AS purchases,
        coalesce(sum(last_non_direct_revenue), 0) AS revenue
    FROM days
    LEFT JOIN campaign_last_non_direct_rollup USING (date_day, campaign_id)
    GROUP BY week_start, ROLLUP (platform, campaign_id)
)
SELECT *,
    CASE WHEN impressions >= 0.005 THEN clicks / impressions END AS click_rate,
    CASE WHEN clicks >= 0.005 THEN spend / clicks END AS cost_per_click,
    CASE WHEN purchases >= 0.005 THEN spend / purchases END AS cost_per_purchase,
    CASE WHEN spend >= 0.005 THEN revenue / spend END AS return_on_spend
FROM weeks
