-- The category and channel of every source and medium that a session can have.
-- uses: flat_events
WITH pairs AS (
    SELECT p.*, (SELECT min(c.source_category) FROM source_categories c WHERE c.source = p.source) AS source_category
    FROM (SELECT source, medium FROM flat_events WHERE source IS NOT NULL UNION SELECT '(direct)', '(none)') p
)
SELECT p.source, p.medium, p.source_category, coalesce(arg_min(r.channel, r.rule_order), 'Unassigned') AS channel
FROM pairs p
LEFT JOIN channel_rules r
    ON (r.source IS NULL OR r.source = p.source)
    AND (r.medium IS NULL OR r.medium = p.medium)
    AND (r.source_category IS NULL OR r.source_category = p.source_category)
GROUP BY ALL
