-- uses: backfill_hourly_facts
SELECT * FROM backfill_hourly_facts
