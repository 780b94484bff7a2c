SELECT
    *,
    CASE WHEN regexp_full_match(hour, '[01][0-9]|2[0-3]')
        THEN ds + to_hours(TRY_CAST(hour AS INTEGER)) END AS local_time
FROM hourly_counts
