-- uses: known_sites, human_log
SELECT site, count(id) AS n_prints, count(id) > 0 AS active
FROM known_sites
LEFT JOIN (
    FROM human_log
    WHERE ds >= DATE '2024-03-02' AND event = 'display_prints' AND content_source = 'DSP' AND valid = 'true'
) USING (site)
GROUP BY site
