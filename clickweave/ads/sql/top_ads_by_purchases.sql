-- uses: sessions_mart
WITH ads AS (
    SELECT date_trunc('month', date_day)::DATE AS month_start, platform, ad_id, coalesce(sum(spend), 0) AS spend
    FROM ad_report
    GROUP BY ALL
), results AS (
    SELECT ads.*, count(*) AS sessions, sum(purchase_count)::BIGINT AS purchases,
        coalesce(sum(sum_event_value_in_usd), 0) AS revenue
    FROM ads
    JOIN sessions_mart ON session_ad_id = ad_id AND date_trunc('month', session_start_date) = month_start
    GROUP BY ALL
)
SELECT month_start, platform,
    (row_number() OVER (PARTITION BY month_start, platform ORDER BY purchases DESC, sessions DESC, ad_id))::INTEGER
        AS position,
    ad_id, spend, sessions, purchases, revenue
FROM results
QUALIFY position <= 10
