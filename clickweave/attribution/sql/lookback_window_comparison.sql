-- uses: latest_touches, session_facts_daily
WITH attributed AS (
    SELECT *, CASE WHEN touch_age <= lookback_days * 86400000000 THEN touch END AS recent
    FROM (SELECT *, unnest([7, 30, 90]) AS lookback_days FROM latest_touches)
    JOIN session_facts_daily USING (stream_id, user_pseudo_id, session_id, session_partition_date)
)
SELECT lookback_days,
    if(recent IS NULL, '(direct)', recent.session_source) AS last_non_direct_source,
    if(recent IS NULL, '(none)', recent.session_medium) AS last_non_direct_medium,
    count(*) AS session_days,
    count(*) FILTER (recent.session_id <> session_id OR recent.session_partition_date <> session_partition_date)
        AS inherited_days,
    sum(purchase_count)::BIGINT AS purchases,
    coalesce(sum(session_partition_sum_event_value_in_usd), 0) AS revenue
FROM attributed
GROUP BY ALL
