-- uses: timed_counts
SELECT
    ds, site, campaign_id, line_item_id, creative_id,
    max(strategy) AS strategy,
    coalesce(sum(n_prints), 0)::BIGINT AS n_prints,
    coalesce(sum(n_clicks), 0)::BIGINT AS n_clicks,
    coalesce(sum(n_conversions), 0)::BIGINT AS n_conversions,
    date_diff('hour', min(local_time), max(local_time)) + 1 AS hours
FROM timed_counts
WHERE creative_id IS NOT NULL
GROUP BY ALL
