-- uses: flat_events
SELECT event_id, event_name, event_date, event_timestamp, stream_id, user_pseudo_id, session_id,
    CASE WHEN event_name IN ('login', 'sign_up') THEN method END AS method,
    CASE WHEN event_name = 'search' THEN search_term END AS search_term,
    CASE WHEN event_name = 'refund' THEN transaction_id END AS transaction_id,
    CASE WHEN event_name NOT IN ('login', 'sign_up', 'search') THEN currency END AS currency,
    CASE WHEN event_name NOT IN ('login', 'sign_up', 'search') THEN value END AS value
FROM flat_events
WHERE event_name IN (
    'login', 'sign_up', 'search', 'generate_lead', 'add_to_cart', 'begin_checkout', 'add_payment_info', 'refund'
)
