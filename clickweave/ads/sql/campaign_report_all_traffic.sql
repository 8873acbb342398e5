-- uses: campaign_report_enriched, platform_totals, campaign_session_rollup, campaign_last_non_direct_rollup
SELECT * FROM campaign_report_enriched
UNION ALL BY NAME
SELECT site.*, conversions AS platform_conversions, value AS platform_conversions_value
FROM (FROM campaign_session_rollup NATURAL FULL JOIN campaign_last_non_direct_rollup) site
ANTI JOIN campaign_report USING (date_day, campaign_id)
LEFT JOIN platform_totals g ON level = 'campaign' AND rank = 1 AND id = site.campaign_id AND g.date_day = site.date_day
WHERE site.campaign_id <> '' AND (sessions > 0 OR last_non_direct_conversions > 0)
