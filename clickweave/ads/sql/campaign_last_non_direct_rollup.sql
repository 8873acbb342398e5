-- uses: touched_session_days
SELECT date_day, campaign_id,
    sum(purchase_count)::BIGINT AS last_non_direct_conversions,
    sum(if(purchase_count > 0, value, 0)) AS last_non_direct_revenue
FROM touched_session_days
GROUP BY ALL
