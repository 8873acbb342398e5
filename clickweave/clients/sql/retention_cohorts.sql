-- uses: session_facts, session_traffic_sources
WITH weeks AS (
    SELECT (stream_id, user_pseudo_id) AS client,
        date_trunc('week', first_value(session_start_date) OVER life)::DATE AS cohort_week,
        first_value(channel) OVER life AS channel,
        ((session_start_date - cohort_week) // 7)::INTEGER AS week_number
    FROM session_facts
    JOIN session_traffic_sources USING (stream_id, user_pseudo_id, session_id)
    WINDOW life AS (
        PARTITION BY stream_id, user_pseudo_id ORDER BY session_start_date, session_start_timestamp, session_id
    )
)
SELECT *, active_clients / cohort_clients AS retention
FROM (SELECT cohort_week, channel, week_number, count(DISTINCT client) AS active_clients FROM weeks GROUP BY ALL)
NATURAL JOIN (SELECT cohort_week, channel, count(DISTINCT client) AS cohort_clients FROM weeks GROUP BY ALL)
