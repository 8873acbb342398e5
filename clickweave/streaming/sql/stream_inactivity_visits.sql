-- uses: client_events
WITH openings AS (
    SELECT stream_id, user_pseudo_id, event_timestamp AS start_timestamp
    FROM client_events
    QUALIFY (event_timestamp - lag(event_timestamp) OVER (PARTITION BY stream_id, user_pseudo_id ORDER BY place)
        <= 30 * 60000000) IS NOT true
)
SELECT e.stream_id, e.user_pseudo_id, start_timestamp, max(event_timestamp) AS end_timestamp, count(*) AS events,
    count(*) FILTER (event_name = 'page_view') AS page_views, count(*) FILTER (event_name = 'purchase') AS purchases
FROM client_events e
ASOF JOIN openings o
    ON o.stream_id = e.stream_id AND o.user_pseudo_id = e.user_pseudo_id AND e.event_timestamp >= o.start_timestamp
GROUP BY ALL
