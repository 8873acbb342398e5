-- uses: session_events
SELECT stream_id, user_pseudo_id, session_id, session_partition_date,
    min(event_timestamp) AS session_partition_timestamp,
    arg_min(page_location, place) AS landing_page_location,
    coalesce(arg_min(source, place), '(direct)') AS session_source,
    if(count(source) = 0, '(none)', arg_min_null(medium, place) FILTER (source IS NOT NULL)) AS session_medium,
    arg_min_null(campaign, place) FILTER (source IS NOT NULL) AS session_campaign,
    arg_min_null(device.category, place) AS device_category,
    arg_min_null(geo.country, place) AS geo_country
FROM session_events
GROUP BY ALL
