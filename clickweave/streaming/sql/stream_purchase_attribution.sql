-- uses: flat_events, ad_landings
SELECT p.event_id, p.stream_id, p.user_pseudo_id, p.event_timestamp, p.event_value_in_usd,
    l.event_id AS landing_event_id, l.campaign_id
FROM flat_events p
LEFT JOIN ad_landings l
    ON l.stream_id = p.stream_id AND l.user_pseudo_id = p.user_pseudo_id
    AND l.event_timestamp BETWEEN p.event_timestamp - 30 * 86400000000 AND p.event_timestamp
WHERE p.event_name = 'purchase'
QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY l.event_timestamp DESC, l.event_id DESC) = 1
