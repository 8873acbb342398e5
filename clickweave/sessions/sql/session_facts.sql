-- uses: session_events
SELECT stream_id, user_pseudo_id, session_id,
    min(session_number) AS session_number,
    min(event_date) AS session_start_date,
    min(event_timestamp) AS session_start_timestamp,
    count(*) FILTER (event_name = 'page_view') AS count_pageviews,
    count(*) FILTER (event_name = 'purchase') AS purchase_count,
    count(*) FILTER (event_name = 'download') AS download_count,
    sum(event_value_in_usd) AS sum_event_value_in_usd
FROM session_events
GROUP BY ALL
