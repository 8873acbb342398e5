-- The session days that have a touch, with their own sales and the ad ids of the touch's landing URL.
-- uses: latest_touches, session_facts_daily
SELECT stream_id, user_pseudo_id, session_id, session_partition_date AS date_day, touch, purchase_count,
    session_partition_sum_event_value_in_usd AS value,
    touch.landing_page_location AS url,
    regexp_extract_all(url, 'utm_id=([^&|?#]*)', 1)[1] AS campaign_id,
    regexp_extract_all(url, 'ad_group_id=([^&|?#]*)', 1)[1] AS ad_group_id,
    regexp_extract_all(url, 'ad_id=([^&|?#]*)', 1)[1] AS ad_id
FROM latest_touches
JOIN session_facts_daily USING (stream_id, user_pseudo_id, session_id, session_partition_date)
WHERE touch_age <= 30 * 86400000000
