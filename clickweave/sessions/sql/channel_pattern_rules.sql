-- uses: channel_grouping
WITH folded AS (
    SELECT *,
        translate(trim(source, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS s,
        translate(trim(coalesce(medium, ''), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS m,
        contains(m, 'cp') OR starts_with(m, 'paid') OR m = 'ppc' AS paid,
        source_category = 'social' OR contains(s, 'facebook') OR contains(s, 'instagram') AS social
    FROM channel_grouping
)
SELECT source, medium, source_category,
    CASE
        WHEN s = '(direct)' AND m IN ('(none)', '(not set)') THEN 'Direct'
        WHEN paid AND social THEN 'Paid Social'
        WHEN paid AND (source_category = 'search' OR s IN ('g', 's')) THEN 'Paid Search'
        WHEN paid THEN 'Paid Other'
        WHEN m = 'banner' THEN 'Display'
        WHEN starts_with(s, 'newsletter') OR ends_with(m, 'mail') THEN 'Email'
        WHEN social THEN 'Organic Social'
        WHEN source_category = 'search' OR m = 'organic' THEN 'Organic Search'
        WHEN m IN ('referral', 'affiliate') AND NOT ends_with(s, '.cardlantern.example') THEN 'Referral'
        ELSE 'Unassigned'
    END AS channel,
    events
FROM folded
