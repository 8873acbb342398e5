-- The host of every page URL, and whether it passes the list of internal hosts.
-- uses: flat_events
SELECT url,
    regexp_replace(url, '^[[:space:]]*([A-Za-z][A-Za-z0-9+.-]*://|//)?', '') AS after_scheme,
    regexp_replace(regexp_extract(after_scheme, '^[^/?#[:space:]]*'), '^[^@]*@', '') AS host_and_port,
    nullif(regexp_extract(host_and_port, '^(\[[^\]]*\]|[^:]*)'), '') AS host,
    coalesce(host NOT IN ('staging.fernmoor.example', 'pay.cardlantern.example'), false) AS kept
FROM (SELECT DISTINCT page_location AS url FROM flat_events WHERE page_location IS NOT NULL)
