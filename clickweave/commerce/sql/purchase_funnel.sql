-- A session is spelled as the digits of its steps. It reaches step 3 if that text fits '1.*2.*3'.
-- uses: session_events
WITH steps (step, step_name) AS (
    VALUES (1, 'view_item'), (2, 'add_to_cart'), (3, 'begin_checkout'), (4, 'add_payment_info'), (5, 'purchase')
), spelled AS (
    SELECT arg_min_null(device.category, place) AS device_category,
        coalesce(string_agg(step::VARCHAR, '' ORDER BY place), '') AS digits
    FROM session_events
    LEFT JOIN steps ON step_name = event_name
    GROUP BY stream_id, user_pseudo_id, session_id
), reached AS (
    SELECT device_category, step,
        count(*) FILTER (regexp_matches(digits, array_to_string(range(1, step + 1), '.*')) OR step = 0) AS sessions
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS step FROM spelled)
    GROUP BY device_category, step
)
SELECT device_category, step, step_name, sessions, step_rate
FROM (
    SELECT *, sessions / nullif(lag(sessions) OVER (PARTITION BY device_category ORDER BY step), 0) AS step_rate
    FROM reached
)
JOIN steps USING (step)
