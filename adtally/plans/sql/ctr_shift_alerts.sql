-- uses: plausible_days
WITH tested AS (
    SELECT
        site, campaign_id, line_item_id, creative_id, today.ds, today.n_prints, today.n_clicks,
        sum(past.n_clicks) + 1::DOUBLE AS a,
        sum(past.n_prints - past.n_clicks) + 1::DOUBLE AS b
    FROM plausible_days today
    JOIN plausible_days past USING (site, campaign_id, line_item_id, creative_id)
    WHERE today.n_prints >= 100 AND today.ds - past.ds BETWEEN 1 AND 3
    GROUP BY ALL
    HAVING count(*) = 3
)
SELECT
    * EXCLUDE (a, b),
    a / (a + b) AS expected_ctr,
    (n_clicks - n_prints * expected_ctr)
        / sqrt(n_prints * expected_ctr * (1 - expected_ctr) * (a + b + n_prints) / (a + b + 1)) AS z_score
FROM tested
WHERE abs(z_score) > 3
