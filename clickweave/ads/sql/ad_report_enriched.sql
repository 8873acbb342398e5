-- uses: ad_report_rows, platform_totals
SELECT r.date_day, platform, account, campaign, ad_group, ad, session_source, session_medium,
    clicks, impressions, spend,
    g.conversions AS platform_conversions, g.value AS platform_conversions_value,
    count_pageviews::DOUBLE AS session_conversions, session_revenue,
    last_non_direct_conversions::DOUBLE AS last_non_direct_conversions, last_non_direct_revenue
FROM ad_report_rows r
LEFT JOIN platform_totals g ON g.level = 'ad' AND g.rank = 1 AND g.id = r.ad_id AND g.date_day = r.date_day
WHERE kind <> 'session' OR count_pageviews > 0
