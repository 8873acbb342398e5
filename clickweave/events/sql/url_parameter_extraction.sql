-- uses: flat_events
SELECT event_id, event_date, page_location,
    regexp_extract_all(page_location, 'gclid=([^&|?#]*)', 1)[1] AS gclid,
    regexp_extract_all(page_location, 'fbclid=([^&|?#]*)', 1)[1] AS fbclid,
    regexp_extract_all(page_location, 'keyword=([^&|?#]*)', 1)[1] AS keyword
FROM flat_events
