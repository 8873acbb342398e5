-- uses: latest_touches, session_facts_daily
SELECT touch.session_medium AS medium, (touch_age // 86400000000)::INTEGER AS days_after_touch,
    sum(purchase_count)::BIGINT AS purchases,
    coalesce(sum(session_partition_sum_event_value_in_usd), 0) AS revenue,
    sum(purchases) OVER (PARTITION BY medium ORDER BY days_after_touch) / sum(purchases) OVER (PARTITION BY medium)
        AS share_by_then
FROM latest_touches
JOIN session_facts_daily USING (stream_id, user_pseudo_id, session_id, session_partition_date)
WHERE purchase_count > 0 AND touch_age IS NOT NULL
GROUP BY medium, days_after_touch
