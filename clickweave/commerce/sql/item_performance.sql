-- uses: event_items
WITH totals AS (
    SELECT item_id,
        arg_max(item_name, (event_timestamp, event_id, item_position)) AS item_name,
        arg_max(item_category, (event_timestamp, event_id, item_position)) AS item_category,
        count(DISTINCT event_id) FILTER (event_name = 'view_item') AS views,
        count(DISTINCT event_id) FILTER (event_name = 'add_to_cart') AS cart_adds,
        count(DISTINCT event_id) FILTER (event_name = 'purchase') AS purchases,
        coalesce(sum(quantity) FILTER (event_name = 'purchase'), 0)::BIGINT AS units,
        coalesce(sum(item_revenue) FILTER (event_name = 'purchase'), 0) AS revenue,
        coalesce(sum(quantity) FILTER (event_name = 'refund'), 0)::BIGINT AS refunded_units
    FROM event_items
    WHERE item_id IS NOT NULL
    GROUP BY item_id
)
SELECT *, CASE WHEN sum(revenue) OVER category > 0 THEN revenue / sum(revenue) OVER category END AS category_share
FROM totals
WINDOW category AS (PARTITION BY item_category)
