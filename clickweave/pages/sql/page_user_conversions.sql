-- uses: flat_events
WITH counted AS (
    SELECT 'page' AS level, page_location, event_date, hour(make_timestamp(event_timestamp))::INTEGER AS hour,
        NULL AS stream_id, NULL AS user_pseudo_id, event_name
    FROM flat_events
    WHERE event_name IN ('page_view', 'purchase', 'download')
    UNION ALL
    SELECT 'user', NULL, NULL, NULL, stream_id, user_pseudo_id, event_name
    FROM flat_events
    WHERE user_pseudo_id IS NOT NULL
)
SELECT * EXCLUDE (event_name),
    count(*) FILTER (event_name = 'page_view') AS page_views,
    count(*) FILTER (event_name = 'purchase') AS purchase_count,
    count(*) FILTER (event_name = 'download') AS download_count
FROM counted
GROUP BY ALL
