-- uses: session_events
SELECT stream_id, user_pseudo_id, session_id,
    min(session_number) AS session_number,
    min(event_date) AS session_start_date,
    min(event_timestamp) AS session_start_timestamp,
    arg_min_null(page_location, place) AS landing_page,
    coalesce(arg_min(source, place), '(direct)') AS session_source,
    if(count(source) = 0, '(none)', arg_min_null(medium, place) FILTER (source IS NOT NULL)) AS session_medium,
    arg_min_null(campaign, place) FILTER (source IS NOT NULL) AS session_campaign,
    arg_min_null(device.category, place) AS device_category,
    arg_min_null(device.browser, place) AS device_browser,
    arg_min_null(geo.country, place) AS geo_country,
    arg_min_null(geo.city, place) AS geo_city
FROM session_events
GROUP BY ALL
