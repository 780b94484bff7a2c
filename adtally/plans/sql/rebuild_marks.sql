-- uses: stored_hours
SELECT site, max(ds_hour) AS ds_hour FROM stored_hours GROUP BY site
