-- uses: flat_events
SELECT event_id, event_name, event_date, event_timestamp, stream_id, user_pseudo_id, session_id, page_location,
    CASE WHEN event_name IN ('first_visit', 'session_start') THEN page_referrer END AS page_referrer,
    CASE WHEN event_name = 'session_start' THEN session_number END AS session_number,
    CASE WHEN event_name IN ('scroll', 'user_engagement') THEN engagement_time_msec END AS engagement_time_msec,
    CASE WHEN event_name = 'download' THEN file_name END AS file_name
FROM flat_events
WHERE event_name IN ('first_visit', 'session_start', 'scroll', 'user_engagement', 'download')
