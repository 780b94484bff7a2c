-- uses: creative_totals
SELECT * FROM creative_totals WHERE n_prints >= 500
