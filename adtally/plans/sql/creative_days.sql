-- uses: busy_creative_days
SELECT * FROM busy_creative_days WHERE ds < DATE '2024-03-01'
