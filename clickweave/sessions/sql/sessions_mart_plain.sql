-- uses: sessions_mart
SELECT * EXCLUDE (session_ad_group_id, session_ad_id, session_utm_id) REPLACE (purchase_count AS conversions)
FROM sessions_mart
