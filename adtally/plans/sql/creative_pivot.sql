-- uses: ctr_series
SELECT
    d.site, d.campaign_id, d.line_item_id, d.ds,
    list(c.creative_id ORDER BY c.creative_id) AS creative_ids,
    list(n_prints ORDER BY c.creative_id) AS prints,
    list(ctr ORDER BY c.creative_id) AS ctrs
FROM (SELECT DISTINCT site, campaign_id, line_item_id, ds FROM ctr_series) d
JOIN (SELECT DISTINCT site, campaign_id, line_item_id, creative_id FROM ctr_series) c
    ON c.site IS NOT DISTINCT FROM d.site
    AND c.campaign_id IS NOT DISTINCT FROM d.campaign_id
    AND c.line_item_id IS NOT DISTINCT FROM d.line_item_id
LEFT JOIN ctr_series s
    ON s.site IS NOT DISTINCT FROM d.site
    AND s.campaign_id IS NOT DISTINCT FROM d.campaign_id
    AND s.line_item_id IS NOT DISTINCT FROM d.line_item_id
    AND s.ds = d.ds AND s.creative_id = c.creative_id
GROUP BY ALL
