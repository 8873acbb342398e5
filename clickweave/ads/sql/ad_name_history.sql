-- uses: ad_names_daily
WITH days AS (
    SELECT level, platform, id, date_day, max(name) AS name
    FROM ad_names_daily
    WHERE id IS NOT NULL AND name IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT level, platform, id, name, min(date_day) AS valid_from, max(date_day) AS last_seen
    FROM (
        SELECT *, row_number() OVER (PARTITION BY level, platform, id ORDER BY date_day)
            - row_number() OVER (PARTITION BY level, platform, id, name ORDER BY date_day) AS run
        FROM days
    )
    GROUP BY level, platform, id, name, run
)
SELECT level, platform, id, (row_number() OVER history)::INTEGER AS version, name, valid_from, last_seen,
    lead(valid_from) OVER history AS valid_to
FROM runs
WINDOW history AS (PARTITION BY level, platform, id ORDER BY valid_from)
