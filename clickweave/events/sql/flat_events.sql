-- Each event once, with every parameter and user property that a model reads.
-- uses: event_parameters
SELECT *
FROM (SELECT DISTINCT ON (event_id) * FROM web_events)
LEFT JOIN (
    SELECT event_id,
        max(int_value) FILTER (key = 'session_id') AS session_id,
        max(int_value) FILTER (key = 'session_number') AS session_number,
        max(int_value) FILTER (key = 'entrances') AS entrances,
        max(int_value) FILTER (key = 'country_code') AS country_code,
        max(int_value) FILTER (key = 'engagement_time_msec') AS engagement_time_msec,
        max(float_value) FILTER (key = 'fit_score') AS fit_score,
        max(string_value) FILTER (key = 'page_location') AS page_location,
        max(string_value) FILTER (key = 'page_referrer') AS page_referrer,
        max(string_value) FILTER (key = 'page_title') AS page_title,
        max(string_value) FILTER (key = 'source') AS source,
        max(string_value) FILTER (key = 'medium') AS medium,
        max(string_value) FILTER (key = 'campaign') AS campaign,
        max(string_value) FILTER (key = 'content') AS content,
        max(string_value) FILTER (key = 'term') AS term,
        max(string_value) FILTER (key = 'clean_event') AS clean_event,
        max(string_value) FILTER (key = 'method') AS method,
        max(string_value) FILTER (key = 'search_term') AS search_term,
        max(string_value) FILTER (key = 'file_name') AS file_name,
        max(string_value) FILTER (key = 'guide_name') AS guide_name,
        max(string_value) FILTER (key = 'transaction_id') AS transaction_id,
        max(string_value) FILTER (key = 'currency') AS currency,
        max(string_value) FILTER (key = 'coupon') AS coupon,
        max(amount) FILTER (key = 'value') AS value,
        max(amount) FILTER (key = 'tax') AS tax,
        max(amount) FILTER (key = 'shipping') AS shipping
    FROM (SELECT *, coalesce(double_value, float_value::DOUBLE, int_value::DOUBLE) AS amount FROM event_parameters)
    WHERE origin = 'event'
    GROUP BY event_id
) USING (event_id)
LEFT JOIN (
    SELECT event_id,
        max(int_value) FILTER (key = 'first_open_time') AS first_open_time,
        max(int_value) FILTER (key = 'membership_level') AS membership_level,
        max(string_value) FILTER (key = 'account_status') AS account_status
    FROM event_parameters
    WHERE origin = 'user'
    GROUP BY event_id
) USING (event_id)
