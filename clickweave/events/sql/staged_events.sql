-- uses: flat_events
SELECT event_id, event_date, event_timestamp, event_name, property_id, stream_id, user_pseudo_id,
    session_id, session_number, user_id,
    length(stream_id) || ':' || stream_id || ':' || length(user_pseudo_id) || ':' || user_pseudo_id AS client_key,
    client_key || ':' || session_id AS session_key,
    session_key || ':' || event_date AS session_partition_key,
    page_location, page_referrer, page_title, source, medium, campaign, content, term, event_value_in_usd
FROM flat_events
