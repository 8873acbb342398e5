-- uses: session_events
SELECT stream_id, user_pseudo_id, session_id, event_id, event_name, event_date, event_timestamp, page_location
FROM session_events
WHERE event_name NOT IN ('first_visit', 'session_start')
QUALIFY place = min(place) OVER (PARTITION BY stream_id, user_pseudo_id, session_id)
