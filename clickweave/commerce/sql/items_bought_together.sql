-- uses: event_items, purchase_events
WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS with_item, count(DISTINCT basket) OVER () AS all_baskets
    FROM (
        SELECT DISTINCT (p.stream_id, transaction_id) AS basket, item_id
        FROM purchase_events p
        JOIN event_items USING (event_id)
        WHERE transaction_id <> '' AND item_id IS NOT NULL
    )
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS baskets,
    a.with_item AS baskets_a, b.with_item AS baskets_b,
    count(*) * a.all_baskets / (a.with_item * b.with_item) AS lift
FROM lines a
JOIN lines b ON a.basket = b.basket AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.with_item, b.with_item, a.all_baskets
