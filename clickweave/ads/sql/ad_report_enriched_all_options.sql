-- uses: ad_report_rows, platform_conversions_daily, url_hosts
SELECT r.date_day, platform, account, campaign, ad_group, ad, session_source, session_medium,
    clicks, impressions, spend,
    platform_conversions, platform_conversions_value,
    purchase_count::DOUBLE AS session_conversions, session_revenue,
    last_non_direct_conversions::DOUBLE AS last_non_direct_conversions, last_non_direct_revenue
FROM ad_report_rows r
LEFT JOIN platform_conversions_daily p ON p.level = 'ad' AND p.id = r.ad_id AND p.date_day = r.date_day
LEFT JOIN url_hosts USING (url)
WHERE (kind <> 'session' OR purchase_count > 0) AND kept IS NOT false
