WITH amounts AS (
    SELECT market_id, date_day, 'revenue' AS measure, NULL AS spent_on, revenue AS amount FROM market_sales
    UNION ALL
    SELECT market_id, date_day, 'spend', platform, spend FROM market_spend
), seen AS (
    SELECT p.market_id, platform, measure, amount, a.market_id = p.market_id AS own,
        a.market_id IN (SELECT market_id FROM market_sales EXCEPT SELECT market_id FROM spend_pauses) AS control,
        date_day BETWEEN first_day - 14 AND first_day - 1 AS earlier,
        date_day BETWEEN first_day + 7 AND last_day AS during
    FROM spend_pauses p
    JOIN amounts a ON measure = 'revenue' OR spent_on = platform
    WHERE last_day >= first_day + 7
), shortfalls AS (
    SELECT market_id, platform, measure,
        coalesce(sum(amount) FILTER (own AND earlier), 0) * coalesce(sum(amount) FILTER (control AND during), 0)
            / sum(amount) FILTER (control AND earlier) - coalesce(sum(amount) FILTER (own AND during), 0) AS shortfall
    FROM seen
    GROUP BY market_id, platform, measure
    HAVING sum(amount) FILTER (control AND earlier) > 0.005
)
SELECT platform, count(*) AS pauses, sum(r.shortfall) AS lost_revenue, sum(s.shortfall) AS saved_spend,
    if(saved_spend >= 0.005, lost_revenue / saved_spend, NULL) AS return_on_spend
FROM shortfalls r
JOIN shortfalls s USING (market_id, platform)
WHERE r.measure = 'revenue' AND s.measure = 'spend'
GROUP BY platform
