-- uses: sessions_mart_mapped
SELECT session_start_date AS date_day, session_utm_id AS campaign_id,
    max(if(session_source = 'facebook', 'meta', session_source)) AS session_source,
    max(session_medium) AS session_medium,
    sum(count_pageviews)::BIGINT AS session_conversions,
    sum(if(count_pageviews > 0, sum_event_value_in_usd, 0)) AS session_revenue,
    count(*) AS sessions
FROM sessions_mart_mapped
GROUP BY ALL
