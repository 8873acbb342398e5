-- uses: flat_events
SELECT event_id, event_date, event_timestamp, event_name, stream_id, user_pseudo_id, session_id,
    page_location, source, medium, event_value_in_usd
FROM flat_events
