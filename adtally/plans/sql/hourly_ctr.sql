-- uses: attribute_clicks
SELECT
    ds, hour, site, campaign_id, line_item_id, creative_id,
    NULL::VARCHAR AS sample_type, count(*) AS n_prints, sum(target)::BIGINT AS n_clicks
FROM attribute_clicks
GROUP BY ALL
