-- uses: session_events
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT session) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM (
    SELECT (stream_id, user_pseudo_id, session_id) AS session,
        regexp_extract(page_location, '^[^?#]*') AS from_page,
        lead(from_page) OVER (PARTITION BY session ORDER BY place) AS to_page
    FROM session_events
    WHERE event_name = 'page_view' AND page_location IS NOT NULL
)
GROUP BY from_page, to_page
