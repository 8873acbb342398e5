-- uses: client_events
SELECT stream_id, user_pseudo_id,
    arg_max(page_location, place) AS most_recent_page_location,
    arg_max(search_term, place) AS most_recent_search_term,
    arg_max(country_code, place) AS most_recent_country_code
FROM client_events
GROUP BY ALL
