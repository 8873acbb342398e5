-- uses: sessions_mart, url_hosts
SELECT stream_id, user_pseudo_id, session_id, landing_page, host, kept IS NOT false AS kept
FROM sessions_mart
LEFT JOIN url_hosts ON url = landing_page
