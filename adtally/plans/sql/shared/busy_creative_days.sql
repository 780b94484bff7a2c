SELECT
    ds, site, campaign_id, line_item_id, creative_id,
    coalesce(sum(n_prints), 0)::BIGINT AS n_prints,
    coalesce(sum(n_clicks), 0)::BIGINT AS n_clicks
FROM hourly_counts
GROUP BY ALL
HAVING sum(n_prints) >= 100
