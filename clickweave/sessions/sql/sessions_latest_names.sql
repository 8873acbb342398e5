-- uses: sessions_mart, ad_names_daily
WITH latest AS (
    SELECT level, id, last(name ORDER BY date_day, name) AS name FROM ad_names_daily WHERE name IS NOT NULL GROUP BY ALL
)
SELECT stream_id, user_pseudo_id, session_id, session_start_date, session_utm_id, session_ad_group_id, session_ad_id,
    coalesce(c.name, s.session_campaign) AS session_campaign, g.name AS session_ad_group, a.name AS session_ad_name,
    purchase_count, sum_event_value_in_usd
FROM sessions_mart s
LEFT JOIN latest c ON c.level = 'campaign' AND c.id = session_utm_id
LEFT JOIN latest g ON g.level = 'ad_group' AND g.id = session_ad_group_id
LEFT JOIN latest a ON a.level = 'ad' AND a.id = session_ad_id
