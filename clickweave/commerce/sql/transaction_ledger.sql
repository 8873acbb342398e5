-- uses: flat_events
SELECT stream_id, transaction_id, event_id, event_date, user_pseudo_id, value AS gross_value,
    count(*) FILTER (event_name = 'purchase') OVER whole AS times_sent,
    count(*) FILTER (event_name = 'refund') OVER whole AS refunds,
    coalesce(sum(value) FILTER (event_name = 'refund') OVER whole, 0) AS refunded_value,
    round(gross_value - refunded_value, 6) AS net_value
FROM flat_events
WHERE event_name IN ('purchase', 'refund') AND transaction_id <> ''
WINDOW whole AS (PARTITION BY stream_id, transaction_id)
QUALIFY event_name = 'purchase' AND row_number() OVER (whole ORDER BY event_name, event_timestamp, event_id) = 1
