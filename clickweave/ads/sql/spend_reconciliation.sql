WITH ads AS (
    SELECT {'day': date_day, 'platform': platform, 'id': campaign_id} AS key,
        coalesce(sum(round(spend::DECIMAL(30, 9) * 100)), 0)::BIGINT AS ad_cents,
        coalesce(sum(clicks), 0)::BIGINT AS ad_clicks
    FROM ad_report
    GROUP BY ALL
), campaigns AS (
    SELECT {'day': date_day, 'platform': platform, 'id': campaign_id} AS key,
        coalesce(sum(round(spend::DECIMAL(30, 9) * 100)), 0)::BIGINT AS campaign_cents,
        coalesce(sum(clicks), 0)::BIGINT AS campaign_clicks
    FROM campaign_report
    GROUP BY ALL
)
SELECT key.day AS date_day, key.platform AS platform, key.id AS campaign_id, ad_cents, campaign_cents,
    coalesce(campaign_cents, 0) - coalesce(ad_cents, 0) AS gap_cents, ad_clicks, campaign_clicks,
    CASE
        WHEN ad_cents IS NULL THEN 'campaign_only'
        WHEN campaign_cents IS NULL THEN 'ads_only'
        WHEN ad_cents = campaign_cents AND ad_clicks = campaign_clicks THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM (FROM ads FULL JOIN campaigns USING (key))
