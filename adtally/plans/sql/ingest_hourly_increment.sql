-- uses: resolve_marks, clean_prints, clean_clicks, hourly_conversions, campaign_strategies
WITH attributed AS (
    SELECT DISTINCT
        id, ds, hour, site, campaign_id, line_item_id, creative_id,
        EXISTS (
            FROM clean_clicks c
            WHERE c.ds >= start_ds AND c.site = p.site AND c.print_id = p.print_id
                AND (c.user_id IS NULL OR c.user_id = p.user_id) AND c.ts < p.ts + INTERVAL 86401 SECOND
        ) AS clicked
    FROM clean_prints p
    JOIN resolve_marks USING (site)
    WHERE ds >= start_ds
),
recounted AS (
    SELECT
        ds, hour, site, campaign_id, line_item_id, creative_id,
        NULL::VARCHAR AS sample_type, count(*) AS n_prints, count(*) FILTER (clicked) AS n_clicks
    FROM attributed
    GROUP BY ALL
)
SELECT recounted.*, coalesce(n_conversions, 0) AS n_conversions, strategy
FROM recounted
LEFT JOIN hourly_conversions USING (ds, hour, site, campaign_id, line_item_id, creative_id)
LEFT JOIN campaign_strategies USING (campaign_id)
QUALIFY rank() OVER (PARTITION BY site ORDER BY ds DESC, hour DESC) > 1
UNION ALL
SELECT hourly_counts.*
FROM hourly_counts
LEFT JOIN resolve_marks USING (site)
WHERE start_ds IS NULL OR ds < start_ds
