-- uses: flat_events
WITH queries AS (
    SELECT event_id, regexp_extract(page_location, '^[^?#]*\?([^#]*)', 1) AS query,
        list_filter(string_split(query, '&'), lambda p: p <> '') AS pieces
    FROM flat_events
)
SELECT event_id, place::INTEGER AS position, split_part(piece, '=', 1) AS param,
    CASE WHEN contains(piece, '=') THEN substr(piece, strpos(piece, '=') + 1) END AS value
FROM (SELECT event_id, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece FROM queries)
