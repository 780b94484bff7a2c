-- uses: known_sites, timed_counts
SELECT DISTINCT site, strftime(local_time, '%Y-%m-%dT%H') AS ds_hour
FROM timed_counts
WHERE site IN (FROM known_sites) AND local_time IS NOT NULL
