-- uses: days_with_choice
SELECT * FROM days_with_choice WHERE ds < DATE '2024-03-01'
