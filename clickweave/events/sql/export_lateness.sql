SELECT property_id, days_late, count(DISTINCT event_id) AS events,
    sum(events) OVER (PARTITION BY property_id ORDER BY days_late) / sum(events) OVER (PARTITION BY property_id)
        AS share_arrived
FROM (
    SELECT *, greatest(make_timestamp(epoch_us(exported_at))::DATE - event_date, 0)::INTEGER AS days_late
    FROM web_events
)
GROUP BY property_id, days_late
