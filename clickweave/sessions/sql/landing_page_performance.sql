-- uses: sessions_mart
SELECT *, bounces / sessions AS bounce_rate, revenue / sessions AS revenue_per_session
FROM (
    SELECT regexp_extract(coalesce(landing_page_location, landing_page), '^[^?#]*') AS page,
        coalesce(session_utm_id, '') <> '' AS tagged,
        count(*) AS sessions,
        count(*) FILTER (count_pageviews <= 1 AND purchase_count = 0) AS bounces,
        sum(purchase_count)::BIGINT AS purchases,
        coalesce(sum(sum_event_value_in_usd), 0) AS revenue
    FROM sessions_mart
    GROUP BY ALL
)
