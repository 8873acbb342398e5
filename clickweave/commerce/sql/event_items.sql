-- uses: flat_events
SELECT event_id, place::INTEGER AS item_position, event_name, event_date, event_timestamp,
    stream_id, user_pseudo_id, session_id, unnest(item), item.price * item.quantity AS item_revenue
FROM (SELECT *, generate_subscripts(items, 1) AS place, unnest(items) AS item FROM flat_events)
WHERE event_name IN ('view_item', 'add_to_cart', 'begin_checkout', 'add_payment_info', 'purchase', 'refund')
