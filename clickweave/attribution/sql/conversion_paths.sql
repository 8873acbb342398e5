-- uses: journey_visits
WITH journeys AS (
    SELECT string_agg(channel, ' > ' ORDER BY place) FILTER (channel IS DISTINCT FROM before) AS path,
        max(value) FILTER (purchase_count > 0) AS value
    FROM (
        SELECT *, lag(channel) OVER (PARTITION BY stream_id, user_pseudo_id, journey ORDER BY place) AS before
        FROM journey_visits
    )
    GROUP BY stream_id, user_pseudo_id, journey
)
SELECT path, count(*) AS journeys, count(value) AS conversions, coalesce(sum(value), 0) AS revenue
FROM journeys
GROUP BY path
