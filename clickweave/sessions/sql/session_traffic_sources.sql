-- uses: session_events, session_dim, source_channels
SELECT stream_id, user_pseudo_id, session_id, session_source, session_medium, session_campaign,
    content AS session_content, term AS session_term, channel
FROM session_dim
LEFT JOIN (
    SELECT DISTINCT ON (stream_id, user_pseudo_id, session_id) stream_id, user_pseudo_id, session_id, content, term
    FROM session_events
    WHERE source IS NOT NULL
    ORDER BY place
) USING (stream_id, user_pseudo_id, session_id)
JOIN source_channels ON source = session_source AND medium IS NOT DISTINCT FROM session_medium
