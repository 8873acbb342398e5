-- uses: platform_conversions_daily, campaign_last_non_direct_rollup
SELECT *, claimed_conversions / nullif(site_purchases, 0) AS claimed_per_purchase
FROM (
    SELECT date_trunc('month', date_day)::DATE AS month_start, campaign_id,
        coalesce(sum(platform_conversions), 0) AS claimed_conversions,
        coalesce(sum(platform_conversions_value), 0) AS claimed_value,
        coalesce(sum(last_non_direct_conversions), 0)::BIGINT AS site_purchases,
        coalesce(sum(last_non_direct_revenue), 0) AS site_revenue
    FROM (SELECT *, id AS campaign_id FROM platform_conversions_daily WHERE level = 'campaign')
    FULL JOIN campaign_last_non_direct_rollup USING (date_day, campaign_id)
    GROUP BY ALL
    HAVING count(platforms) > 0
)
