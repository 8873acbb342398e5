WITH days AS (
    SELECT platform, campaign_id, date_day, coalesce(sum(round(spend::DECIMAL(30, 9) * 100)), 0)::BIGINT AS spend_cents
    FROM campaign_report
    WHERE campaign_id IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT d.*, count(h.date_day) AS history_days,
        CASE WHEN count(h.date_day) >= 7 THEN median(h.spend_cents::DOUBLE) END AS median_cents
    FROM days d
    LEFT JOIN days h
        ON h.platform = d.platform AND h.campaign_id = d.campaign_id
        AND h.date_day >= d.date_day - 14 AND h.date_day < d.date_day
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN coalesce(median_cents, 0) <= 0 THEN 'unknown'
        WHEN spend_cents > 3 * median_cents THEN 'high'
        WHEN 3 * spend_cents < median_cents THEN 'low'
        ELSE 'normal'
    END AS flag
FROM compared
