WITH days AS (
    SELECT platform, campaign_id, sum(clicks) AS clicks, sum(spend) AS spend
    FROM campaign_report
    WHERE campaign_id IS NOT NULL
    GROUP BY platform, campaign_id, date_day
)
SELECT platform, campaign_id, count(*) AS days,
    if(count(DISTINCT clicks) = 1, 0, covar_pop(ln(clicks), ln(spend)) / var_pop(ln(spend))) AS elasticity,
    exp(avg(ln(clicks)) - elasticity * avg(ln(spend))) AS clicks_at_one_dollar,
    if(count(DISTINCT clicks) = 1, NULL, corr(ln(clicks), ln(spend)) ** 2) AS r_squared
FROM days
WHERE clicks > 0 AND spend > 0.005
GROUP BY platform, campaign_id
HAVING count(*) >= 7 AND max(spend) - min(spend) > 0.005
