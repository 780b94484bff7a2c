-- uses: stored_hours, valid_marks
SELECT * FROM stored_hours h WHERE NOT EXISTS (FROM valid_marks m WHERE m.site = h.site AND m.ds_hour >= h.ds_hour)
