-- uses: event_items
WITH last_adds AS (
    SELECT *, NOT EXISTS (
        FROM event_items p
        WHERE p.event_name = 'purchase' AND (p.event_timestamp, p.event_id) > (a.event_timestamp, a.event_id)
            AND (p.stream_id, p.user_pseudo_id, p.item_id) = (a.stream_id, a.user_pseudo_id, a.item_id)
    ) AS abandoned
    FROM event_items a
    WHERE event_name = 'add_to_cart' AND user_pseudo_id IS NOT NULL AND item_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stream_id, user_pseudo_id, item_id ORDER BY event_timestamp DESC, event_id DESC, item_position DESC
    ) = 1
)
SELECT item_id, count(*) AS clients, count(*) FILTER (abandoned) AS abandoning_clients,
    coalesce(sum(item_revenue) FILTER (abandoned), 0) AS abandoned_value
FROM last_adds
GROUP BY item_id
