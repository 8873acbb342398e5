-- The events that have a session, with their place in the order of all events.
-- uses: flat_events
SELECT *, event_date AS session_partition_date, row_number() OVER (ORDER BY event_timestamp, event_id) AS place
FROM flat_events
WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
