-- uses: flat_events
SELECT stream_id, date_trunc('hour', make_timestamp(event_timestamp)) AS hour_start,
    regexp_extract(page_location, '^[^?#]*') AS page,
    count(*) AS page_views, count(*) FILTER (entrances = 1) AS entrances
FROM flat_events
WHERE event_name = 'page_view'
GROUP BY ALL
