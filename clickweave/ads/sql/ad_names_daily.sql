-- The id and name that each row of the ad report has at each level.
SELECT 'campaign' AS level, platform, date_day, campaign_id AS id, campaign_name AS name FROM ad_report
UNION ALL
SELECT 'ad_group', platform, date_day, ad_group_id, ad_group_name FROM ad_report
UNION ALL
SELECT 'ad', platform, date_day, ad_id, ad_name FROM ad_report
