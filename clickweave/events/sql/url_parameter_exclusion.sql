-- uses: flat_events
WITH parts AS (
    SELECT url,
        regexp_extract(url, '^[^?#]*') AS page,
        regexp_extract(url, '(?s)#.*') AS fragment,
        string_split(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '&') AS pieces,
        list_filter(pieces, lambda p: split_part(p, '=', 1) NOT IN ('gclid', 'fbclid', '_ga')) AS kept,
        nullif(array_to_string(list_filter(kept, lambda p: p <> ''), '&'), '') AS query
    FROM (SELECT page_location AS url FROM flat_events UNION SELECT page_referrer FROM flat_events)
), cleaned AS (
    SELECT url, page || coalesce('?' || query, '') || fragment AS clean_url
    FROM parts
    WHERE len(kept) < len(pieces)
)
SELECT event_id,
    e.page_location AS original_page_location, coalesce(l.clean_url, e.page_location) AS page_location,
    e.page_referrer AS original_page_referrer, coalesce(r.clean_url, e.page_referrer) AS page_referrer
FROM flat_events e
LEFT JOIN cleaned l ON l.url = e.page_location
LEFT JOIN cleaned r ON r.url = e.page_referrer
