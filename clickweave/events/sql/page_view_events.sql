-- uses: flat_events
SELECT event_id, event_date, event_timestamp, stream_id, user_pseudo_id, session_id,
    page_location, page_referrer, page_title, entrances, clean_event, country_code AS country
FROM flat_events
WHERE event_name = 'page_view'
