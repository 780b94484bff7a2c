-- uses: human_log
SELECT prints.*, coalesce(n_clicks, 0) AS n_clicks
FROM (
    SELECT ds, site, campaign_id, line_item_id, creative_id, count(*) AS n_prints
    FROM human_log
    WHERE event = 'display_prints' AND content_source = 'DSP' AND valid = 'true'
    GROUP BY ALL
) prints
LEFT JOIN (
    SELECT ds, site, campaign_id, line_item_id, creative_id, count(*) AS n_clicks
    FROM human_log
    WHERE event = 'display_clicks' AND content_source = 'DSP'
    GROUP BY ALL
) USING (ds, site, campaign_id, line_item_id, creative_id)
