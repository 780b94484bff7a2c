-- uses: hourly_facts
SELECT * FROM hourly_facts
