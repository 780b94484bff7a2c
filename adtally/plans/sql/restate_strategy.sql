-- uses: campaign_strategies
SELECT h.* REPLACE (coalesce(c.strategy, h.strategy) AS strategy)
FROM hourly_counts h
LEFT JOIN campaign_strategies c USING (campaign_id)
