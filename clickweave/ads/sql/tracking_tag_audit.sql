-- uses: sessions_mart, ad_name_mappings
WITH tags AS (
    SELECT session_source, purchase_count, coalesce(landing_page_location, landing_page) AS url,
        unnest(['utm_id', 'ad_group_id', 'ad_id']) AS parameter,
        unnest(['campaign', 'ad_group', 'ad']) AS level,
        unnest([session_utm_id, session_ad_group_id, session_ad_id]) AS id
    FROM sessions_mart
    WHERE lower(session_medium) IN ('cpc', 'ppc', 'paid_social', 'banner') AND session_medium ~ '[[:ascii:]]*'
)
SELECT session_source, parameter,
    CASE
        WHEN url IS NULL THEN 'no_url'
        WHEN id IS NULL THEN 'missing'
        WHEN right(left(url, strpos(url, parameter || '=') - 1), 1) NOT IN ('?', '&', '#') THEN 'misread'
        WHEN id = '' THEN 'empty'
        WHEN names IS NULL THEN 'unknown'
        WHEN names > 1 THEN 'ambiguous'
        ELSE 'ok'
    END AS status,
    count(*) AS sessions, sum(purchase_count)::BIGINT AS purchases
FROM tags
LEFT JOIN (SELECT level, id, count(*) AS names FROM ad_name_mappings GROUP BY ALL) USING (level, id)
GROUP BY ALL
