-- uses: client_events, client_dim, user_properties_latest, derived_user_properties
SELECT *
FROM client_dim
NATURAL LEFT JOIN user_properties_latest
NATURAL JOIN derived_user_properties
NATURAL JOIN (SELECT stream_id, user_pseudo_id, arg_max(user_id, place) AS last_user_id FROM client_events GROUP BY ALL)
