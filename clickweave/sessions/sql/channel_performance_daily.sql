-- uses: session_facts, session_traffic_sources
SELECT session_start_date, stream_id, channel,
    count(*) AS sessions,
    count(*) FILTER (session_number = 1) AS new_sessions,
    count(DISTINCT user_pseudo_id) AS clients,
    sum(count_pageviews)::BIGINT AS page_views,
    sum(purchase_count)::BIGINT AS purchases,
    coalesce(sum(sum_event_value_in_usd), 0) AS revenue,
    avg((purchase_count > 0)::INTEGER) AS conversion_rate,
    count(*) / sum(count(*)) OVER (PARTITION BY session_start_date, stream_id) AS session_share
FROM session_facts
JOIN session_traffic_sources USING (stream_id, user_pseudo_id, session_id)
GROUP BY session_start_date, stream_id, channel
