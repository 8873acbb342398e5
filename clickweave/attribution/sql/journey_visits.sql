-- Session days with their channel, their place among those of the client, and the number of their journey.
-- uses: session_facts_daily, session_traffic_sources_daily
SELECT stream_id, user_pseudo_id, channel, purchase_count,
    session_partition_timestamp AS start,
    coalesce(session_partition_sum_event_value_in_usd, 0) AS value,
    row_number() OVER earlier AS place,
    count(nullif(purchase_count, 0)) OVER earlier AS journey
FROM session_facts_daily
NATURAL JOIN session_traffic_sources_daily
WINDOW earlier AS (
    PARTITION BY stream_id, user_pseudo_id ORDER BY session_partition_timestamp, session_id, session_partition_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
