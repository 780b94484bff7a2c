-- uses: creative_posteriors
SELECT * FROM creative_posteriors
