-- uses: hourly_facts
SELECT * FROM hourly_facts QUALIFY rank() OVER (PARTITION BY site ORDER BY ds DESC, hour DESC) > 1
