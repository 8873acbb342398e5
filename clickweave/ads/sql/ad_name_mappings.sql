-- uses: ad_names_daily
SELECT DISTINCT level, id, name FROM ad_names_daily
