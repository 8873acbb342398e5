-- uses: flat_events
WITH checked AS (
    SELECT *, list_transform(event_params, lambda e: e.key) AS keys
    FROM flat_events
    JOIN (SELECT event_id, count(*) AS copies FROM web_events GROUP BY event_id) USING (event_id)
)
SELECT property_id, event_date,
    sum(copies)::BIGINT AS row_count,
    (sum(copies) - count(*))::BIGINT AS repeated_rows,
    count(*) FILTER (event_name IS NULL) AS no_name,
    count(*) FILTER (user_pseudo_id IS NULL) AS no_client,
    count(*) FILTER (user_pseudo_id IS NULL OR session_id IS NULL) AS no_session,
    count(*) FILTER (event_name = 'page_view' AND coalesce(page_location, '') = '') AS no_location,
    count(*) FILTER (list_unique(keys) < list_count(keys)) AS repeated_key,
    count(*) FILTER (make_timestamp(epoch_us(exported_at))::DATE - event_date >= 3) AS too_late
FROM checked
GROUP BY property_id, event_date
