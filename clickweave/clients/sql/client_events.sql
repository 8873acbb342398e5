-- The events that have a client, with their place in the order of all events.
-- uses: flat_events
SELECT *, row_number() OVER (ORDER BY event_timestamp, event_id) AS place
FROM flat_events
WHERE user_pseudo_id IS NOT NULL
