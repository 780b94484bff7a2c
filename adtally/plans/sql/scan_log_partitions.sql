-- uses: known_sites
SELECT ds, site, event, count(*) AS n_rows, count(DISTINCT id) AS n_events, count(DISTINCT "user".user_id) AS n_users
FROM ad_log
WHERE ds >= DATE '2024-03-02' AND ds < DATE '2024-03-09' AND site IN (FROM known_sites)
GROUP BY ALL
