-- uses: session_events
SELECT stream_id, user_pseudo_id, session_id, session_partition_date,
    min(event_timestamp) AS session_partition_timestamp,
    count(*) FILTER (event_name = 'page_view') AS count_pageviews,
    count(*) FILTER (event_name = 'purchase') AS purchase_count,
    sum(event_value_in_usd) AS session_partition_sum_event_value_in_usd
FROM session_events
GROUP BY ALL
