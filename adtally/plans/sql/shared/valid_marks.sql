SELECT site, ds_hour
FROM ingest_marks
WHERE regexp_full_match(ds_hour, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])') AND TRY_CAST(ds_hour[:10] AS DATE) IS NOT NULL
