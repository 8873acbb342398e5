-- The first entry of each key in the two lists of an event.
SELECT event_id, origin, entry.key AS key, unnest(entry.value)
FROM (
    SELECT event_id, 'event' AS origin, generate_subscripts(event_params, 1) AS place,
        unnest(list_transform(event_params, lambda e: {'key': e.key, 'value': e.value})) AS entry
    FROM web_events
    UNION ALL
    SELECT event_id, 'user', generate_subscripts(user_properties, 1),
        unnest(list_transform(user_properties, lambda e: {'key': e.key, 'value': e.value}))
    FROM web_events
)
QUALIFY row_number() OVER (PARTITION BY event_id, origin, entry.key ORDER BY place) = 1
