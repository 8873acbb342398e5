-- uses: client_events, user_properties_latest
SELECT *
FROM user_properties_latest
NATURAL JOIN (
    SELECT stream_id, user_pseudo_id, max(event_timestamp) AS updated_timestamp
    FROM client_events
    WHERE membership_level IS NOT NULL OR account_status IS NOT NULL
    GROUP BY ALL
)
