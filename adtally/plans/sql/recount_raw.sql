-- uses: human_log
SELECT
    p.ds AS cday, hour(p.ts) AS chour, p.content_source, p.campaign_id, p.line_item_id, p.creative_id,
    count(*) AS n_prints, count(c.id) AS n_clicks
FROM (FROM human_log WHERE event = 'display_prints' AND ts IS NOT NULL) p
LEFT JOIN (FROM human_log WHERE event = 'display_clicks') c
    ON c.site = p.site AND c.print_id = p.print_id AND (c.user_id IS NULL OR c.user_id = p.user_id)
    AND c.ts < p.ts + INTERVAL 86401 SECOND
GROUP BY ALL
