-- uses: stored_hours, valid_marks
WITH kept AS (
    SELECT DISTINCT * FROM valid_marks m WHERE ds_hour <= (SELECT max(ds_hour) FROM stored_hours WHERE site = m.site)
)
SELECT *, 'kept' AS origin FROM kept
UNION ALL
SELECT *, 'added' FROM stored_hours h WHERE ds_hour > coalesce((SELECT max(ds_hour) FROM kept WHERE site = h.site), '')
