-- uses: client_events
SELECT stream_id, user_pseudo_id,
    min(event_date) AS first_seen_date,
    min(event_timestamp) AS first_timestamp,
    max(event_timestamp) AS last_timestamp,
    arg_min(page_location, place) AS first_page_location,
    arg_max(page_location, place) AS last_page_location,
    arg_min_null(device.category, place) AS first_device_category,
    arg_max_null(geo.country, place) AS last_geo_country,
    count(DISTINCT session_id) AS sessions,
    count(*) FILTER (event_name = 'purchase') AS purchase_count
FROM client_events
GROUP BY ALL
