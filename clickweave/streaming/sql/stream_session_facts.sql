-- uses: session_events
SELECT stream_id, user_pseudo_id, session_id,
    min(event_timestamp) AS session_start_timestamp,
    max(event_timestamp) AS last_timestamp,
    count(*) FILTER (event_name = 'page_view') AS count_pageviews,
    count(*) FILTER (event_name = 'purchase') AS purchase_count,
    sum(event_value_in_usd) AS sum_event_value_in_usd,
    arg_min(page_location, place) FILTER (event_name NOT IN ('first_visit', 'session_start')) AS landing_page_location,
    coalesce(arg_min(source, place), '(direct)') AS session_source
FROM session_events
GROUP BY ALL
