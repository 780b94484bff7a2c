-- uses: creative_daily
SELECT *
FROM creative_daily
WHERE site IS NOT NULL AND campaign_id IS NOT NULL AND line_item_id IS NOT NULL
    AND n_prints > 0 AND n_clicks BETWEEN 0 AND n_prints
