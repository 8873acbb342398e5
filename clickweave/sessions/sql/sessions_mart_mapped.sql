-- uses: sessions_mart, ad_name_mappings
SELECT s.* EXCLUDE (session_campaign),
    a.name AS session_ad_name, g.name AS session_ad_group, coalesce(c.name, s.session_campaign) AS session_campaign
FROM sessions_mart s
LEFT JOIN ad_name_mappings c ON c.level = 'campaign' AND c.id = session_utm_id
LEFT JOIN ad_name_mappings g ON g.level = 'ad_group' AND g.id = session_ad_group_id
LEFT JOIN ad_name_mappings a ON a.level = 'ad' AND a.id = session_ad_id
