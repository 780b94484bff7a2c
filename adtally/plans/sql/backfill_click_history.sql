-- uses: hourly_ctr
SELECT
    site, campaign_id, line_item_id, creative_id,
    sum(n_prints)::BIGINT AS n_prints,
    sum(n_clicks)::BIGINT AS n_clicks,
    date_diff('hour', min(ds + to_hours(hour::INTEGER)), max(ds + to_hours(hour::INTEGER))) + 1 AS hours
FROM (FROM hourly_ctr QUALIFY rank() OVER (PARTITION BY site ORDER BY ds DESC, hour DESC) > 1)
WHERE creative_id IS NOT NULL
GROUP BY ALL
