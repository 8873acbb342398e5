-- uses: session_events, session_dim_daily, source_channels
SELECT stream_id, user_pseudo_id, session_id, session_partition_date, session_partition_timestamp,
    session_source, session_medium, session_campaign, content AS session_content, term AS session_term, channel
FROM session_dim_daily
LEFT JOIN (
    SELECT DISTINCT ON (stream_id, user_pseudo_id, session_id, session_partition_date)
        stream_id, user_pseudo_id, session_id, session_partition_date, content, term
    FROM session_events
    WHERE source IS NOT NULL
    ORDER BY place
) USING (stream_id, user_pseudo_id, session_id, session_partition_date)
JOIN source_channels ON source = session_source AND medium IS NOT DISTINCT FROM session_medium
