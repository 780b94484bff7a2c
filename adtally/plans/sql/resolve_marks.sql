-- uses: known_sites, valid_marks
SELECT
    site,
    coalesce(latest, '2024-03-02T00') AS mark,
    latest IS NULL AS cold_start,
    strptime(mark, '%Y-%m-%dT%H') + INTERVAL 4 HOUR AS mark_ts,
    mark[:10]::DATE - if(cold_start, 0, 1) AS start_ds
FROM known_sites
LEFT JOIN (SELECT site, max(ds_hour) AS latest FROM valid_marks GROUP BY site) USING (site)
