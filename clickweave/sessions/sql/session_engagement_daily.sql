-- uses: session_events, session_facts, session_dim
WITH times AS (
    SELECT stream_id, user_pseudo_id, session_id, coalesce(sum(engagement_time_msec), 0) / 1000 AS seconds
    FROM session_events
    GROUP BY ALL
)
SELECT f.session_start_date, stream_id, device_category, count(*) AS sessions,
    count(*) FILTER (seconds >= 10 OR count_pageviews >= 2 OR purchase_count + download_count > 0) AS engaged_sessions,
    engaged_sessions / sessions AS engagement_rate,
    sum(seconds) AS engagement_seconds
FROM session_facts f
JOIN session_dim USING (stream_id, user_pseudo_id, session_id)
JOIN times USING (stream_id, user_pseudo_id, session_id)
GROUP BY f.session_start_date, stream_id, device_category
