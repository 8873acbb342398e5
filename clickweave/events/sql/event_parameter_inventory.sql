WITH distinct_events AS (
    SELECT DISTINCT ON (event_id) * FROM web_events
), entries AS (
    SELECT 'event' AS scope, event_id, event_name, event_date, entry.key AS key, unnest(entry.value)
    FROM (SELECT *, unnest(event_params) AS entry FROM distinct_events)
    UNION ALL
    SELECT 'user', event_id, event_name, event_date, entry.key, unnest(entry.value)
    FROM (SELECT *, unnest(user_properties) AS entry FROM distinct_events)
)
SELECT scope, event_name, key, count(*) AS entries, count(DISTINCT event_id) AS events,
    count(string_value) AS string_values, count(int_value) AS int_values,
    count(float_value) AS float_values, count(double_value) AS double_values,
    count(*) FILTER (string_value IS NULL AND coalesce(int_value, float_value, double_value) IS NULL) AS empty_values,
    min(event_date) AS first_date, max(event_date) AS last_date
FROM entries
WHERE key IS NOT NULL
GROUP BY scope, event_name, key
