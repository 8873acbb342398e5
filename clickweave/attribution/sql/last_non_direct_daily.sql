-- uses: latest_touches
SELECT stream_id, user_pseudo_id, session_id, session_partition_date,
    recent.session_id AS touch_session_id,
    recent.session_partition_date AS touch_date,
    if(recent IS NULL, '(direct)', recent.session_source) AS last_non_direct_source,
    if(recent IS NULL, '(none)', recent.session_medium) AS last_non_direct_medium,
    recent.session_campaign AS last_non_direct_campaign
FROM (SELECT *, CASE WHEN touch_age <= 30 * 86400000000 THEN touch END AS recent FROM latest_touches)
