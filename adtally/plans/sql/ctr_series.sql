-- uses: creative_daily
SELECT site, campaign_id, line_item_id, creative_id, ds, n_prints, n_clicks, n_clicks / nullif(n_prints, 0) AS ctr
FROM creative_daily
