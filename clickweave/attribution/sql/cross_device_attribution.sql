-- uses: session_facts_daily, session_dim_daily, identity_stitching
WITH days AS (
    SELECT *, (stream_id, user_pseudo_id) AS client, session_partition_timestamp AS start,
        (session_id, session_partition_date, stream_id, user_pseudo_id) AS key,
        if(group_user_id IS NULL, [stream_id, user_pseudo_id], [group_user_id]) AS person
    FROM session_facts_daily
    NATURAL JOIN session_dim_daily
    NATURAL JOIN identity_stitching
), credited AS (
    SELECT d.purchase_count, d.session_partition_sum_event_value_in_usd AS value, t.client <> d.client AS elsewhere,
        coalesce(t.session_source, '(direct)') AS last_non_direct_source,
        if(t.session_source IS NULL, '(none)', t.session_medium) AS last_non_direct_medium
    FROM days d
    LEFT JOIN days t
        ON t.person = d.person AND t.session_source <> '(direct)'
        AND t.start BETWEEN d.start - 30 * 86400000000 AND d.start
    WHERE d.purchase_count > 0
    QUALIFY row_number() OVER (PARTITION BY d.key ORDER BY t.key = d.key DESC, t.start DESC, t.key DESC) = 1
)
SELECT last_non_direct_source, last_non_direct_medium,
    sum(purchase_count)::BIGINT AS purchases, coalesce(sum(value), 0) AS revenue,
    coalesce(sum(purchase_count) FILTER (elsewhere), 0)::BIGINT AS cross_device_purchases
FROM credited
GROUP BY ALL
