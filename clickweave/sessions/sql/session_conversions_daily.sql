-- uses: session_events
SELECT stream_id, user_pseudo_id, session_id, session_partition_date,
    count(*) FILTER (event_name = 'purchase') AS purchase_count,
    count(*) FILTER (event_name = 'download') AS download_count
FROM session_events
GROUP BY ALL
