-- uses: touched_session_days, ad_name_mappings
SELECT stream_id, user_pseudo_id, session_id, date_day,
    coalesce(c.name, touch.session_campaign) AS campaign, g.name AS ad_group, a.name AS ad,
    touch.session_source AS session_source, touch.session_medium AS session_medium,
    purchase_count AS last_non_direct_conversions, value AS last_non_direct_revenue
FROM touched_session_days
LEFT JOIN ad_name_mappings c ON c.level = 'campaign' AND c.id = campaign_id
LEFT JOIN ad_name_mappings g ON g.level = 'ad_group' AND g.id = ad_group_id
LEFT JOIN ad_name_mappings a ON a.level = 'ad' AND a.id = ad_id
WHERE purchase_count > 0
