-- uses: sessions_mart
WITH acquired AS (
    SELECT (stream_id, user_pseudo_id) AS client, purchase_count, sum_event_value_in_usd AS value,
        first_value(session_utm_id) OVER life AS campaign_id,
        session_start_timestamp - first_value(session_start_timestamp) OVER life AS age
    FROM sessions_mart
    WINDOW life AS (PARTITION BY stream_id, user_pseudo_id ORDER BY session_start_timestamp, session_id)
    QUALIFY first_value(session_number) OVER life = 1 AND campaign_id <> ''
), campaigns AS (
    SELECT campaign_id, count(DISTINCT client) AS clients, count(DISTINCT client) FILTER (purchase_count > 0) AS buyers,
        coalesce(sum(value) FILTER (age < 7 * 86400000000), 0) AS revenue_7d,
        coalesce(sum(value) FILTER (age < 30 * 86400000000), 0) AS revenue_30d,
        coalesce(sum(value), 0) AS revenue_all
    FROM acquired
    GROUP BY campaign_id
)
SELECT *, spend / clients AS cost_per_client
FROM campaigns
LEFT JOIN (SELECT campaign_id, coalesce(sum(spend), 0) AS spend FROM campaign_report GROUP BY ALL) USING (campaign_id)
