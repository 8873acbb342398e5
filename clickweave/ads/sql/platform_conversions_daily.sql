-- uses: platform_totals
SELECT level, date_day, id,
    arg_min(conversions, rank) AS platform_conversions,
    arg_min(value, rank) AS platform_conversions_value,
    count(*) AS platforms
FROM platform_totals
GROUP BY ALL
