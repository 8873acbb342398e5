-- Cleaning a URL never makes it null, so it can as well be done after the first and last ones are chosen.
-- uses: url_parameter_exclusion, sessions_mart, client_dim
WITH urls AS (
    SELECT DISTINCT original_page_location AS url, page_location AS clean FROM url_parameter_exclusion
), cleaned AS (
    SELECT m.* REPLACE (
            (SELECT clean FROM urls WHERE url = m.landing_page) AS landing_page,
            (SELECT clean FROM urls WHERE url = m.landing_page_location) AS landing_page_location
        ),
        (SELECT clean FROM urls WHERE url = c.first_page_location) AS first_page_location,
        (SELECT clean FROM urls WHERE url = c.last_page_location) AS last_page_location
    FROM sessions_mart m
    JOIN client_dim c USING (stream_id, user_pseudo_id)
)
SELECT * EXCLUDE (url) REPLACE (
    regexp_extract_all(url, 'ad_group_id=([^&|?#]*)', 1)[1] AS session_ad_group_id,
    regexp_extract_all(url, 'ad_id=([^&|?#]*)', 1)[1] AS session_ad_id,
    regexp_extract_all(url, 'utm_id=([^&|?#]*)', 1)[1] AS session_utm_id
)
FROM (SELECT *, coalesce(landing_page_location, landing_page) AS url FROM cleaned)
