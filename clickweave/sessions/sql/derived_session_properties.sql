-- uses: session_events
SELECT stream_id, user_pseudo_id, session_id,
    arg_max(page_location, place) AS most_recent_page_location,
    arg_max(search_term, place) AS most_recent_search_term,
    arg_max(first_open_time, place) AS first_open_time,
    arg_max(membership_level, place) AS membership_level
FROM session_events
GROUP BY ALL
