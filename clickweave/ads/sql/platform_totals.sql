-- What each platform claims per level, day and id. The lowest rank takes precedence.
SELECT level, rank, date_day, id::VARCHAR AS id, sum(conversions) AS conversions, sum(conversions_value) AS value
FROM (
    SELECT 'ad' AS level, 1 AS rank, date_day, ad_id AS id, conversions, conversions_value FROM google_ads_ad_report
    UNION ALL
    SELECT 'ad', 2, date_day, ad_id, conversions, conversions_value FROM facebook_ads_ad_report
    UNION ALL
    SELECT 'campaign', 1, date_day, campaign_id, conversions, conversions_value FROM google_ads_campaign_report
    UNION ALL
    SELECT 'campaign', 2, date_day, campaign_id, conversions, conversions_value FROM facebook_ads_campaign_report
    UNION ALL
    SELECT 'campaign', 3, date_day, campaign_id, conversions, conversions_value FROM microsoft_ads_campaign_report
)
GROUP BY ALL
