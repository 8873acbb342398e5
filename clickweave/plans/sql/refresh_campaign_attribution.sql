-- A first run builds the daily tables in full, so it gives what the events themselves give.
-- uses: campaign_last_non_direct_rollup
SELECT * FROM campaign_last_non_direct_rollup
