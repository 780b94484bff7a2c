SELECT *, TRY_CAST(hour AS INTEGER) AS int_hour FROM hourly_counts WHERE ds >= DATE '2024-02-23'
