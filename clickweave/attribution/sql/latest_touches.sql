-- Each session day with the latest non-direct one of its client up to its start, however long ago.
-- uses: session_dim_daily
SELECT d.stream_id, d.user_pseudo_id, d.session_id, d.session_partition_date, t AS touch,
    d.session_partition_timestamp - t.session_partition_timestamp AS touch_age
FROM session_dim_daily d
LEFT JOIN (FROM session_dim_daily WHERE session_source <> '(direct)') t
    ON t.stream_id = d.stream_id
    AND t.user_pseudo_id = d.user_pseudo_id
    AND t.session_partition_timestamp <= d.session_partition_timestamp
QUALIFY row_number() OVER (
    PARTITION BY d.stream_id, d.user_pseudo_id, d.session_id, d.session_partition_date
    ORDER BY t.session_id = d.session_id AND t.session_partition_date = d.session_partition_date DESC,
        t.session_partition_timestamp DESC, t.session_id DESC, t.session_partition_date DESC
) = 1
