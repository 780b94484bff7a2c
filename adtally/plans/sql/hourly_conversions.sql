-- uses: extract_conversions
SELECT ds, hour, site, campaign_id, line_item_id, creative_id, count(DISTINCT order_id) AS n_conversions
FROM extract_conversions
GROUP BY ALL
