-- uses: flat_events
SELECT page_location, event_date, hour(make_timestamp(event_timestamp))::INTEGER AS hour,
    count(*) FILTER (event_name = 'page_view') AS page_views,
    count(DISTINCT (stream_id, user_pseudo_id)) FILTER (event_name = 'page_view' AND user_pseudo_id IS NOT NULL)
        AS clients,
    count(*) FILTER (event_name = 'page_view' AND entrances = 1) AS entrances,
    count(*) FILTER (event_name = 'purchase') AS purchase_count
FROM flat_events
WHERE event_name IN ('page_view', 'purchase')
GROUP BY ALL
