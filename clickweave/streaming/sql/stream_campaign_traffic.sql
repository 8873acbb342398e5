-- uses: ad_landings
SELECT *, spend / landings AS cost_per_landing
FROM (SELECT event_date, campaign_id, count(*) AS landings FROM ad_landings GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT date_day AS event_date, campaign_id, sum(clicks)::BIGINT AS clicks, sum(spend) AS spend
    FROM campaign_report
    GROUP BY ALL
)
