-- uses: journey_visits
WITH touches AS (
    SELECT t.channel, sale.purchase_count, sale.value,
        count(*) OVER whole AS n,
        t.place = min(t.place) OVER whole AS is_first,
        t.place = sale.place AS is_last,
        pow(0.5, (sale.start - t.start) / (7 * 86400000000)) AS decay,
        sum(decay) OVER whole AS all_decay
    FROM journey_visits t
    JOIN journey_visits sale USING (stream_id, user_pseudo_id, journey)
    WHERE sale.purchase_count > 0 AND sale.start - t.start <= 30 * 86400000000
    WINDOW whole AS (PARTITION BY stream_id, user_pseudo_id, journey)
), weighted AS (
    SELECT *,
        unnest(['first_touch', 'last_touch', 'linear', 'position', 'time_decay']) AS model,
        unnest([
            is_first::DOUBLE,
            is_last::DOUBLE,
            1 / n,
            CASE WHEN n < 3 THEN 1 / n WHEN is_first OR is_last THEN 0.4 ELSE 0.2 / (n - 2) END,
            decay / all_decay
        ]) AS weight
    FROM touches
)
SELECT model, channel, sum(weight * purchase_count) AS purchases, sum(weight * value) AS revenue
FROM weighted
GROUP BY model, channel
