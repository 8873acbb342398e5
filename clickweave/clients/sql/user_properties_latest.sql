-- uses: client_events
SELECT stream_id, user_pseudo_id,
    arg_max(membership_level, place) AS membership_level,
    arg_max(account_status, place) AS account_status
FROM client_events
WHERE membership_level IS NOT NULL OR account_status IS NOT NULL
GROUP BY ALL
