-- uses: session_events
SELECT stream_id, s.search_term, count(DISTINCT s.event_id) AS searches,
    count(DISTINCT (user_pseudo_id, session_id)) AS sessions,
    count(DISTINCT (user_pseudo_id, session_id))
        FILTER (p.place > s.place) AS purchasing_sessions
FROM session_events s
LEFT JOIN (FROM session_events WHERE event_name = 'purchase') p USING (stream_id, user_pseudo_id, session_id)
WHERE s.event_name = 'search' AND s.search_term <> ''
GROUP BY ALL
