-- uses: flat_events
SELECT event_id, event_date, event_timestamp, stream_id, user_pseudo_id, session_id,
    page_location, country_code, guide_name, fit_score
FROM flat_events
WHERE event_name = 'size_guide_open'
