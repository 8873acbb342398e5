-- uses: flat_events
SELECT event_id, event_date, event_timestamp, stream_id, user_pseudo_id, session_id,
    transaction_id, currency, coupon, value, tax, shipping, event_value_in_usd,
    coalesce(len(items), 0) AS item_lines,
    coalesce(list_sum(list_transform(items, lambda i: i.quantity)), 0)::BIGINT AS total_quantity
FROM flat_events
WHERE event_name = 'purchase'
