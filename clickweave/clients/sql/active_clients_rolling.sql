SELECT *, active_1d / nullif(active_28d, 0) AS stickiness
FROM (
    SELECT d.stream_id, d.event_date,
        count(DISTINCT user_pseudo_id) FILTER (a.event_date = d.event_date) AS active_1d,
        count(DISTINCT user_pseudo_id) FILTER (a.event_date > d.event_date - 7) AS active_7d,
        count(DISTINCT user_pseudo_id) AS active_28d
    FROM (SELECT DISTINCT stream_id, event_date FROM web_events) d
    JOIN (SELECT DISTINCT stream_id, event_date, user_pseudo_id FROM web_events) a
        ON a.stream_id = d.stream_id AND a.event_date BETWEEN d.event_date - 27 AND d.event_date
    GROUP BY ALL
)
