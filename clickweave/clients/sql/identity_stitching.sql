WITH RECURSIVE links AS (
    SELECT DISTINCT stream_id, user_pseudo_id, user_id
    FROM web_events
    WHERE user_pseudo_id IS NOT NULL AND user_id <> ''
), reachable (user_id, other) AS (
    SELECT user_id, user_id FROM links
    UNION
    SELECT r.user_id, b.user_id
    FROM reachable r
    JOIN links a ON a.user_id = r.other
    JOIN links b USING (stream_id, user_pseudo_id)
), grouped AS (
    SELECT DISTINCT stream_id, user_pseudo_id, group_user_id,
        count(DISTINCT (stream_id, user_pseudo_id)) OVER (PARTITION BY group_user_id) AS clients,
        count(DISTINCT user_id) OVER (PARTITION BY group_user_id) AS members
    FROM links
    JOIN (SELECT user_id, min(other) AS group_user_id FROM reachable GROUP BY user_id) USING (user_id)
)
SELECT stream_id, user_pseudo_id, group_user_id,
    coalesce(clients, 1) AS group_clients, coalesce(members, 0) AS group_members
FROM (SELECT DISTINCT stream_id, user_pseudo_id FROM web_events WHERE user_pseudo_id IS NOT NULL)
LEFT JOIN grouped USING (stream_id, user_pseudo_id)
