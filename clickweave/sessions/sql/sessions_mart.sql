-- uses: session_events, session_facts, session_dim
WITH networks (network, codes) AS (
    -- The short codes that ad platforms fill in as the source.
    VALUES ('google', ['g', 's', 'd', 'vp']), ('youtube', ['ytv']), ('instagram', ['ig']),
        ('facebook', ['an', 'msg', 'fb'])
), landings AS (
    SELECT stream_id, user_pseudo_id, session_id,
        arg_min(page_location, place) FILTER (event_name NOT IN ('first_visit', 'session_start')) AS location
    FROM session_events
    GROUP BY ALL
)
SELECT f.*, 1::BIGINT AS sessions, landing_page, session_medium, session_campaign,
    device_category, device_browser, geo_country, geo_city,
    coalesce(network, d.session_source) AS session_source,
    count_pageviews AS conversions,
    location AS landing_page_location,
    regexp_extract_all(coalesce(location, landing_page), 'ad_group_id=([^&|?#]*)', 1)[1] AS session_ad_group_id,
    regexp_extract_all(coalesce(location, landing_page), 'ad_id=([^&|?#]*)', 1)[1] AS session_ad_id,
    regexp_extract_all(coalesce(location, landing_page), 'utm_id=([^&|?#]*)', 1)[1] AS session_utm_id
FROM session_facts f
JOIN landings USING (stream_id, user_pseudo_id, session_id)
LEFT JOIN (FROM session_dim WHERE session_number IS NOT NULL) d USING (stream_id, user_pseudo_id, session_id)
LEFT JOIN networks ON list_contains(codes, d.session_source)
