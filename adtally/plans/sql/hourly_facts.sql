-- uses: hourly_ctr, hourly_conversions, campaign_strategies
SELECT hourly_ctr.*, coalesce(n_conversions, 0) AS n_conversions, strategy
FROM hourly_ctr
LEFT JOIN hourly_conversions USING (ds, hour, site, campaign_id, line_item_id, creative_id)
LEFT JOIN campaign_strategies USING (campaign_id)
