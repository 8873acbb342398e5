-- uses: flat_events, source_channels
SELECT c.source, c.medium, c.source_category, c.channel, count(*) AS events
FROM flat_events e
JOIN source_channels c ON c.source = e.source AND c.medium IS NOT DISTINCT FROM e.medium
GROUP BY ALL
