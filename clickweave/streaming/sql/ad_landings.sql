-- The page views whose URL carries a campaign id.
-- uses: flat_events
SELECT event_id, event_date, event_timestamp, stream_id, user_pseudo_id,
    regexp_extract(page_location, 'utm_id=([^&|?#]*)', 1) AS campaign_id
FROM flat_events
WHERE event_name = 'page_view' AND campaign_id <> ''
